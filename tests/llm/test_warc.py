"""Tests for WARC processing. All pages, including the corrupted ones, are synthetic."""

import gzip
import json
import zlib

import pytest

from tests.llm.corpus import create_df, with_conflicting_columns
from tillbook.llm.html_text import parse_html
from tillbook.llm.warc import Message, derive_records, digest, read_warc, write_warc

SAMPLE_HTML = (
    '<!DOCTYPE html><html lang="fr"><head><meta name=robots content="none"><title>A &amp; B</title>'
    '<script>var t="</p>";</script></head><body><!-- <p>ad --><h1>Café</h1>'
    '<p>1 < 2, <a title="a>b" href="/x?a=1&amp;b=2">see <b>he</b>re</a>.<br>Next'
)
EXPECTED_TEXT = "Café\n1 < 2, see here.\nNext"


def make_response_record(
    body, *http_headers, number=1, kind="response", payload_digest=None
):
    block = "\r\n".join(["HTTP/1.1 200 OK", *http_headers, "", ""]).encode() + body
    headers = [
        ("WARC-Type", kind),
        ("WARC-Record-ID", f"<urn:test:{number}>"),
        ("WARC-Target-URI", "http://example.org/é"),
        ("WARC-Date", "2024-05-06T07:08:09Z"),
        ("WARC-Payload-Digest", payload_digest or digest(body)),
        ("WARC-Block-Digest", digest(block)),
        ("Content-Length", len(block)),
    ]
    return Message("WARC/1.0", headers, block).to_record()


def collect_derived_records(spark, records):
    df = with_conflicting_columns(
        create_df(spark, list(enumerate(records)), "n long, record binary"), "problem"
    )
    derived_rows = derive_records(df, keep=["n", "problem"]).collect()
    return {(row.n, row.warc_type): row for row in derived_rows}


def get_content_block(row):
    return Message.parse(row.record).body[: row.content_length]


def test_derived_records_are_linked_and_preserve_headers_and_digests(spark):
    source = make_response_record(
        SAMPLE_HTML.encode(),
        "Content-Type: text/html",
        "Set-Cookie: a",
        "Set-Cookie: b",
    )
    rows = collect_derived_records(spark, [source])
    metadata = rows[0, "metadata"]
    conversion = rows[0, "conversion"]
    for row in (metadata, conversion):
        headers = Message.parse(row.record).named()
        assert headers["warc-refers-to"] == row.refers_to == "<urn:test:1>"
        assert headers["warc-target-uri"] == "http://example.org/é"
        assert headers["warc-date"] == "2024-05-06T07:08:09Z"
        assert headers["warc-source-payload-digest"] == digest(SAMPLE_HTML.encode())
        assert (
            headers["warc-block-digest"]
            == row.block_digest
            == digest(get_content_block(row))
        )
        assert (
            row.record.endswith(get_content_block(row) + b"\r\n\r\n")
            and row.problem is None
        )
    assert (
        Message.parse(metadata.record).named()["warc-concurrent-to"]
        == conversion.record_id
    )
    assert get_content_block(conversion).decode() == EXPECTED_TEXT

    envelope = json.loads(get_content_block(metadata))["Envelope"]
    http = envelope["Payload-Metadata"]["HTTP-Response-Metadata"]
    assert envelope["WARC-Header-Metadata"] == dict(Message.parse(source).headers)
    assert http["Headers"] == {"Content-Type": "text/html", "Set-Cookie": ["a", "b"]}
    assert http["HTML-Metadata"]["Head"]["Title"] == "A & B"
    assert http["HTML-Metadata"]["Head"]["Metas"] == [
        {"name": "robots", "content": "none"}
    ]
    assert http["HTML-Metadata"]["Links"] == [
        {"path": "A@/href", "url": "/x?a=1&b=2", "text": "see here"}
    ]


def test_decodes_transfer_content_and_character_encodings(spark):
    compressed = gzip.compress(SAMPLE_HTML.encode())
    chunked = b"".join(
        b"%x\r\n%s\r\n" % (len(c), c) for c in (compressed[:9], compressed[9:], b"")
    )
    sources = [
        make_response_record(
            chunked, "Transfer-Encoding: chunked", "Content-Encoding: gzip"
        ),
        make_response_record(
            SAMPLE_HTML.encode("latin-1"),
            "Content-Type: text/html;\r\n charset=ISO-8859-1",
        ),
        make_response_record(
            SAMPLE_HTML.encode(), "Content-Type: text/html; charset=no-such"
        ),
        make_response_record(
            EXPECTED_TEXT.encode("utf-8-sig"), "Content-Type: text/plain"
        ),
    ]
    rows = collect_derived_records(spark, sources)
    assert {
        get_content_block(rows[n, "conversion"]).decode() for n in range(len(sources))
    } == {EXPECTED_TEXT}


def test_malformed_and_edge_case_records(spark):
    sources = [
        None,
        b"no record",
        make_response_record(b"", kind="request"),
        make_response_record(b"\x89PNG", "Content-Type: image/png"),
        make_response_record(b"not packed", "Content-Encoding: gzip"),
        make_response_record(b"text", payload_digest=digest(b"other")),
        make_response_record(b"a longer text")[:-9],
        make_response_record(b""),
        make_response_record(b""),
        make_response_record(b"<p>word " * 200_000),
    ]
    rows = collect_derived_records(spark, sources)
    assert {
        key: row.problem for key, row in rows.items() if key[1] != "conversion"
    } == {
        (0, None): "not a WARC record",
        (1, None): "not a WARC record",
        (3, "metadata"): None,
        (4, "metadata"): "body cannot be unpacked",
        (5, "metadata"): "wrong payload digest",
        (6, "metadata"): "block is cut off",
        **{(n, "metadata"): None for n in (7, 8, 9)},
    }
    assert sorted(n for n, warc_type in rows if warc_type == "conversion") == [
        5,
        6,
        7,
        8,
        9,
    ]
    assert rows[7, "conversion"][1:] == rows[8, "conversion"][1:]
    assert rows[7, "conversion"].content_length == 0
    assert get_content_block(rows[9, "conversion"]).count(b"word") == 200_000
    assert collect_derived_records(spark, []) == {}


@pytest.mark.parametrize(
    "start", ["<", "<a ", '<a b="', "<!--", "<script>", "<title ", "&"]
)
def test_unclosed_markup_is_parsed_in_one_pass(start):
    assert parse_html("text " + start * 100_000).text.startswith("text")


def test_files_round_trip(spark, tmp_path):
    records = [
        make_response_record(b"\xff\r\n\r\nWARC/1.0\r\n" * number, number=number)
        for number in range(9)
    ]
    write_warc(
        create_df(spark, [(r,) for r in [*records, None]], "record binary"),
        f"{tmp_path}/out",
    )
    (tmp_path / "out" / "plain.warc").write_bytes(b"".join(records))
    rows = read_warc(spark, f"{tmp_path}/out").collect()
    assert sorted(row.record for row in rows) == sorted(records * 2)


def test_corrupt_file_is_reported_and_earlier_records_are_preserved(spark, tmp_path):
    first, second = (
        gzip.compress(make_response_record(b"text %d" % n, number=n)) for n in (1, 2)
    )
    file_tails = {
        "whole": second,
        "cut": second[:40],
        "junk": b"junk",
        "bad": second[:10] + b"\xff",
    }
    for name, tail in file_tails.items():
        (tmp_path / name).write_bytes(first + tail)
    rows = derive_records(read_warc(spark, str(tmp_path)), keep=["path"]).collect()
    actual = {(row.path.rsplit("/", 1)[1], row.refers_to, row.problem) for row in rows}
    assert actual == {
        *((name, "<urn:test:1>", None) for name in file_tails),
        ("whole", "<urn:test:2>", None),
        *((name, None, "not a WARC record") for name in ("cut", "junk", "bad")),
    }


def test_decompresses_deflate_bodies_with_and_without_zlib_header(spark):
    bodies = [zlib.compress(SAMPLE_HTML.encode(), wbits=bits) for bits in (15, -15)]
    rows = collect_derived_records(
        spark,
        [make_response_record(body, "Content-Encoding: deflate") for body in bodies],
    )
    assert [get_content_block(rows[n, "conversion"]).decode() for n in (0, 1)] == [
        EXPECTED_TEXT,
        EXPECTED_TEXT,
    ]
