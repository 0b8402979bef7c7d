"""Derives metadata (WAT) and plain-text (WET) records from the responses of a web archive.

Each row holds the bytes of one WARC record (ISO 28500) in ``record``. Responses are converted
within their input partition, so no shuffle is needed.
"""

import base64
import gzip
import hashlib
import io
import json
import re
import uuid
import zlib
from collections.abc import Iterable, Iterator, Sequence
from typing import BinaryIO, NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, substring
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tillbook.llm.batches import MAX_CHUNK_BYTES, iter_chunks, quoted
from tillbook.llm.html_text import ParsedPage, parse_html

DERIVED_SCHEMA = (
    "warc_type string, record_id string, refers_to string, target_uri string, warc_date string, "
    "source_digest string, block_digest string, content_length long, problem string, record binary"
)
# A body that would decompress beyond this size is reported as a problem instead.
MAX_DECOMPRESSED_BYTES = 1 << 28

_RECORD_TERMINATOR = b"\r\n\r\n"
_BLANK_LINE = re.compile(rb"\r?\n\r?\n")
_CHARSET = re.compile(rb"""charset\s*=\s*["']?([\w.:-]+)""", re.IGNORECASE)


class Message(NamedTuple):
    """A WARC record or an HTTP response: a start line, ordered headers and a body."""

    first_line: str
    headers: list[tuple[str, str]]
    body: bytes

    @classmethod
    def parse(cls, data: bytes) -> "Message":
        head, *body = _BLANK_LINE.split(data, 1)
        try:
            text = head.decode()
        except UnicodeDecodeError:
            text = head.decode("latin-1")
        first_line, *lines = re.sub(r"\r?\n[ \t]+", " ", text).split("\n")
        fields = (line.partition(":") for line in lines)
        headers = [
            (name.strip(), value.strip()) for name, colon, value in fields if colon
        ]
        return cls(first_line.strip(), headers, b"".join(body))

    def named(self) -> dict[str, str]:
        """Return the first value of each header, keyed by lowercase name."""
        return {name.lower(): value for name, value in reversed(self.headers)}

    def listed(self) -> dict[str, str | list[str]]:
        """Return all headers in their original case; repeated headers map to a list of values."""
        grouped = {}
        for name, value in self.headers:
            grouped.setdefault(name, []).append(value)
        return {
            name: values[0] if len(values) == 1 else values
            for name, values in grouped.items()
        }

    def to_record(self) -> bytes:
        lines = [
            f"{name}: {value}" for name, value in self.headers if value is not None
        ]
        return (
            "\r\n".join([self.first_line, *lines]).encode()
            + _RECORD_TERMINATOR
            + self.body
            + _RECORD_TERMINATOR
        )


def derive_records(records: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Derive a ``metadata`` record per response, plus a ``conversion`` record for HTML or text.

    Both reference the response in ``WARC-Refers-To`` and carry its URI, date and payload digest.
    The metadata record also references the conversion record and holds all WARC and HTTP headers,
    the title, the meta tags and the links as JSON. Ids are deterministic, so reruns and duplicate
    rows produce the same records. ``keep`` columns are passed through unless their names collide
    with derived columns.

    ``problem`` reports a digest mismatch, a truncated block or an undecodable body. Null or
    non-WARC input produces one row with only that derived column set. Other record types are
    skipped, and an empty page produces an empty conversion record.
    """
    derived_schema = StructType.fromDDL(DERIVED_SCHEMA)
    keep = [name for name in keep if name.lower() not in derived_schema.names]
    projected = records.select(*map(quoted, keep), "record")
    derived_type = pa.struct(to_arrow_schema(derived_schema))
    output_names = [*keep, *derived_schema.names]

    def derive_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in iter_chunks(batches, "record"):
            derived = [
                _derive_from_response(record or b"")
                for record in chunk["record"].to_pylist()
            ]
            source_indices = pa.array(
                [i for i, rows in enumerate(derived) for _ in rows], pa.int64()
            )
            columns = pa.array(
                [row for rows in derived for row in rows], derived_type
            ).flatten()
            passthrough = [column.take(source_indices) for column in chunk.columns[:-1]]
            yield pa.record_batch([*passthrough, *columns], names=output_names)

    return projected.mapInArrow(
        derive_batches, StructType(projected.schema.fields[:-1] + derived_schema.fields)
    )


def _derive_from_response(data: bytes) -> list[dict]:
    source = Message.parse(data)
    headers = source.named()
    length = headers.get("content-length", "")
    if not source.first_line.startswith("WARC/") or not re.fullmatch(
        "[0-9]{1,18}", length
    ):
        return [{"problem": "not a WARC record"}]
    if headers.get("warc-type", "").lower() != "response":
        return []

    block = source.body[: int(length)]
    is_http = block.startswith(b"HTTP/")
    response = Message.parse(block) if is_http else Message("", [], block)
    page, problem = _extract_content(
        response.body, response.named() if is_http else headers
    )
    if len(block) < int(length):
        problem = "block is cut off"
    elif not _verify_digest(headers.get("warc-block-digest"), block):
        problem = "wrong block digest"
    elif not _verify_digest(headers.get("warc-payload-digest"), response.body):
        problem = "wrong payload digest"

    source_info = {
        "refers_to": headers.get("warc-record-id") or _record_id(digest(data)),
        "target_uri": headers.get("warc-target-uri"),
        "warc_date": headers.get("warc-date"),
        "source_digest": headers.get("warc-payload-digest") or digest(response.body),
        "problem": problem,
    }
    conversions = (
        [_build_derived_record("conversion", "text/plain", page.text, source_info)]
        if page
        else []
    )
    envelope = _build_envelope(source, response, page, source_info["source_digest"])
    conversion_id = conversions[0]["record_id"] if conversions else None
    return [
        _build_derived_record(
            "metadata", "application/json", envelope, source_info, conversion_id
        ),
        *conversions,
    ]


def _build_derived_record(
    warc_type: str,
    media_type: str,
    content: str,
    source_info: dict,
    concurrent_to: str | None = None,
) -> dict:
    block = content.encode(errors="replace")
    record_info = {
        "warc_type": warc_type,
        "record_id": _record_id(f"{warc_type} {source_info['refers_to']}"),
        "block_digest": digest(block),
        "content_length": len(block),
    }
    headers = [
        ("WARC-Type", warc_type),
        ("WARC-Target-URI", source_info["target_uri"]),
        ("WARC-Date", source_info["warc_date"]),
        ("WARC-Record-ID", record_info["record_id"]),
        ("WARC-Refers-To", source_info["refers_to"]),
        ("WARC-Concurrent-To", concurrent_to),
        ("WARC-Source-Payload-Digest", source_info["source_digest"]),
        ("WARC-Block-Digest", record_info["block_digest"]),
        ("Content-Type", f"{media_type}; charset=utf-8"),
        ("Content-Length", len(block)),
    ]
    return {
        **source_info,
        **record_info,
        "record": Message("WARC/1.1", headers, block).to_record(),
    }


def _build_envelope(
    source: Message, response: Message, page: ParsedPage | None, payload_digest: str
) -> str:
    status = dict(
        zip(("Version", "Status", "Reason"), response.first_line.split(None, 2))
    )
    http_metadata = {
        "Response-Message": status,
        "Headers": response.listed(),
        "Entity-Length": len(response.body),
        "Entity-Digest": payload_digest,
    }
    if page:
        head = {"Title": page.title, "Language": page.language, "Metas": page.metas}
        http_metadata["HTML-Metadata"] = {"Head": head, "Links": page.links}
    envelope = {
        "Format": source.first_line,
        "WARC-Header-Metadata": source.listed(),
        "Payload-Metadata": {"HTTP-Response-Metadata": http_metadata},
    }
    return json.dumps({"Envelope": envelope})


def _extract_content(
    body: bytes, headers: dict[str, str]
) -> tuple[ParsedPage | None, str | None]:
    """Parse an HTML or plain-text body into ``(page, problem)``; both are None for other types."""
    content_type = headers.get("content-type", "text/html").lower()
    if "html" not in content_type and not content_type.startswith("text/plain"):
        return None, None
    try:
        if "chunked" in headers.get("transfer-encoding", "").lower():
            body = _decode_chunked(body)
        if headers.get("content-encoding", "").lower() not in ("", "identity"):
            body = _decompress(body)
    except (ValueError, OverflowError, zlib.error):
        return None, "body cannot be unpacked"
    charset_match = _CHARSET.search(content_type.encode()) or _CHARSET.search(
        body, 0, 1024
    )
    try:
        text = body.decode(
            charset_match[1].decode() if charset_match else "utf-8", "replace"
        )
    except (LookupError, UnicodeError):
        text = body.decode("utf-8", "replace")
    text = text.removeprefix("\ufeff")
    return parse_html(text) if "html" in content_type else ParsedPage(text), None


def _decode_chunked(body: bytes) -> bytes:
    stream, chunks = io.BytesIO(body), []
    while size := int(stream.readline().partition(b";")[0], 16):
        chunks.append(stream.read(size))
        stream.readline()
    return b"".join(chunks)


def _decompress(body: bytes) -> bytes:
    """Decompress gzip, zlib, or the raw stream that many servers send as ``deflate``."""
    magic = int.from_bytes(body[:2])
    has_header = magic == 0x1F8B or (magic & 0x0F00 == 0x0800 and magic % 31 == 0)
    decompressor = zlib.decompressobj(
        zlib.MAX_WBITS | 32 if has_header else -zlib.MAX_WBITS
    )
    content = decompressor.decompress(body, MAX_DECOMPRESSED_BYTES)
    if not decompressor.eof:
        raise ValueError("The body is cut off or too large")
    return content


def digest(content: bytes) -> str:
    """Return the SHA-1 digest in the ``sha1:<base32>`` format used by web archives."""
    return "sha1:" + base64.b32encode(hashlib.sha1(content).digest()).decode()


def _verify_digest(declared: str | None, content: bytes) -> bool:
    """Check ``content`` against its digest. Missing digests and unknown algorithms pass."""
    algorithm, _, expected = (declared or "").lower().partition(":")
    if algorithm not in ("md5", "sha1", "sha256", "sha512"):
        return True
    actual = hashlib.new(algorithm, content).digest()
    if expected == actual.hex():
        return True
    return expected.rstrip("=") == base64.b32encode(actual).decode().lower().rstrip("=")


def _record_id(name: str) -> str:
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, name).urn}>"


def read_warc(spark: SparkSession, path: str) -> DataFrame:
    """Read plain or gzipped WARC files into one ``path`` and ``record`` row per record.

    A task loads each file's raw bytes whole, so files must be under 2 GB, as is customary. A
    truncated or corrupt gzip file yields the records before the error followed by a null record,
    which ``derive_records`` reports.
    """

    def split_records(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for file_path, content in zip(batch["path"].to_pylist(), batch["content"]):
                stream = io.BufferedReader(pa.BufferReader(content.as_buffer()))
                is_gzipped = stream.peek(2).startswith(b"\x1f\x8b")
                for records in _iter_record_batches(
                    gzip.open(stream) if is_gzipped else stream
                ):
                    records = pa.array(records, pa.binary())
                    yield pa.record_batch(
                        {"path": [file_path] * len(records), "record": records}
                    )

    files = spark.read.format("binaryFile").load(path).select("path", "content")
    return files.mapInArrow(split_records, "path string, record binary")


def _iter_record_batches(stream: BinaryIO) -> Iterator[list[bytes | None]]:
    records, batch_bytes = [], 0
    try:
        for record in _iter_records(stream):
            records.append(record)
            batch_bytes += len(record)
            if batch_bytes >= MAX_CHUNK_BYTES:
                yield records
                records, batch_bytes = [], 0
    except (EOFError, gzip.BadGzipFile, zlib.error):
        records.append(None)
    if records:
        yield records


def _iter_records(stream: BinaryIO) -> Iterator[bytes]:
    while header := stream.readline():
        if not header.startswith(b"WARC/"):
            continue
        while (line := stream.readline()).strip():
            header += line
        length = re.search(rb"(?im)^content-length:\s*(\d{1,10})\s*$", header)
        yield header + b"\r\n" + stream.read(
            int(length[1]) if length else 0
        ) + _RECORD_TERMINATOR


def write_warc(records: DataFrame, path: str) -> None:
    """Write one gzipped WARC file per partition to a new directory, skipping null records."""
    unterminated = substring(
        "record", 1, F.length("record") - len(_RECORD_TERMINATOR)
    ).cast("string")
    lines = records.where(col("record").isNotNull()).select(unterminated)
    lines.write.text(path, compression="gzip", lineSep=_RECORD_TERMINATOR.decode())
