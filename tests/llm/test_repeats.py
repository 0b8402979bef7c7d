import os
import random
import re

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    with_conflicting_columns,
)
from tillbook.llm.arrays import Ragged
from tillbook.llm.external import PageStore, ExternalSortQueue, to_arrow_uri
from tillbook.llm.induced_sort import iter_sorted_suffixes
from tillbook.llm.repeats import remove_repeats
from tillbook.session import configured


def brute_force_remove_repeats(texts: dict, length=100):
    seen, results = set(), {}
    for doc_id, text in sorted(texts.items()):
        data = (text or "").encode()
        duplicate_mask = bytearray(len(data))
        for start in range(len(data) - length + 1):
            if data[start : start + length] in seen:
                duplicate_mask[start : start + length] = b"x" * length
            seen.add(data[start : start + length])
        retained_bytes = bytes(
            byte for byte, is_duplicate in zip(data, duplicate_mask) if not is_duplicate
        )
        results[doc_id] = (
            len(data),
            [match.span() for match in re.finditer(b"x+", duplicate_mask)],
            retained_bytes,
        )
    return results


def removed(rows, **settings):
    results = remove_repeats(rows, **settings).collect()
    assert len(results) == len({row.doc_id for row in results})
    return {
        row.doc_id: (row.n_bytes, list(map(tuple, row.removed)), row.kept)
        for row in results
    }


@pytest.fixture(scope="module")
def texts():
    passage = generate_text(1, 80)
    line = generate_text(2, 30)[:90]
    corpus = [
        *EDGE_CASE_TEXTS,
        *(
            f"{generate_text(10 + n, n)} {passage} {generate_text(50 + n, 9)}"
            for n in range(12)
        ),
        *(
            f"{generate_text(90 + n % 5, 9)}{line}{generate_text(200 + n, 20)}"
            for n in range(15)
        ),
        *(f"{size}<{passage[:size]}>{size}" for size in (99, 100, 101)),
        *[generate_text(3, 300)] * 3,
        *(
            "b" * 100,
            "c" * 101,
            "é梦" * 200,
            "xyz" * 2000,
            generate_text(4, 20) * 3,
            generate_text(5, 12_000) * 2,
        ),
        *(
            generate_text(6, 40)[:150],
            generate_text(6, 40)[150:],
            generate_text(6, 40)[90:200],
        ),
    ]
    random.Random(0).shuffle(corpus)
    return {7 * i - 50: text for i, text in enumerate(corpus)}


@pytest.mark.parametrize("alphabet", [b"ab", b"aaaab", b"\x00\x01\xff", b"abcdefghij"])
@pytest.mark.parametrize("memory", [30_000, 1 << 26])
def test_suffix_and_lcp_arrays_match_naive_sort(tmp_path, alphabet, memory):
    rng = random.Random(len(alphabet))
    strings = [
        bytes(rng.choices(alphabet, k=rng.randint(0, 90))) for _ in range(40)
    ] * 2
    blocks = (
        Ragged.of_bytes(pa.array(strings[start : start + 7]))
        for start in range(0, len(strings), 7)
    )
    with PageStore(str(tmp_path), memory) as store:
        positions, lcp = map(
            np.concatenate, zip(*iter_sorted_suffixes(blocks, 20, store))
        )
    assert (store.spilled_bytes > 3 * memory) == (memory < 1 << 26)
    assert not os.listdir(tmp_path)

    suffixes = [string[start:] for string in strings for start in range(len(string))]
    order = sorted(range(len(suffixes)), key=suffixes.__getitem__)[::-1]
    assert positions.tolist() == order
    common_prefixes = (
        os.path.commonprefix([suffixes[a], suffixes[b]])
        for a, b in zip(order, order[1:])
    )
    assert lcp.tolist() == [0, *(min(len(prefix), 20) for prefix in common_prefixes)]


def test_queue_exceeding_memory_merges_in_multiple_passes(tmp_path):
    keys = np.random.default_rng(0).integers(500, size=20_000)
    with PageStore(str(tmp_path), 8_000) as store:
        queue = ExternalSortQueue(store, "key")
        for chunk in np.split(keys, 200):
            queue.push(pa.record_batch({"key": chunk}))
        assert np.concatenate(
            [batch["key"] for batch in queue.drain()]
        ).tolist() == sorted(keys)


def test_page_store_spills_to_hadoop_style_uri(tmp_path):
    spill_dir = tmp_path / "100% full"
    batch = pa.record_batch({"key": range(100)})
    with PageStore(f"file:{spill_dir}", 8) as store:
        page = store.put(batch)
        assert os.listdir(spill_dir)
        assert store.pop(page) == batch
    assert to_arrow_uri("s3a://bucket/two words") == "s3://bucket/two%20words"


def test_removed_bytes_match_brute_force(spark, texts, no_broadcast):
    docs = documents(spark, list(texts.values()), ids=texts)
    assert removed(
        with_conflicting_columns(docs, "anchor", "kept", "start")
    ) == brute_force_remove_repeats(texts)


@pytest.mark.parametrize(
    "settings",
    [{"memory_bytes": 1 << 17}, {"shard_bytes": 500, "crowded_fragments": 12}],
)
def test_spilling_and_shard_splitting_preserve_results(spark, texts, settings):
    short_texts = {
        doc_id: text for doc_id, text in texts.items() if len(text or "") < 10_000
    }
    docs = documents(spark, list(short_texts.values()), ids=short_texts)
    assert removed(docs, length=40, **settings) == brute_force_remove_repeats(
        short_texts, length=40
    )


@pytest.mark.parametrize("batch_rows", ["7", "10000"])
def test_keeps_windows_matching_only_on_prefix_and_suffix(spark, batch_rows):
    rng = random.Random(1)
    original = generate_text(7, 250)
    edited_texts = {0: original, 1: "ab" * 300 + original[:150] + "ab" * 70}
    for doc_id in range(2, 30):
        chars = list(original)
        for pos in rng.sample(range(len(chars)), 12):
            chars[pos] = rng.choice(["#", "#", "", "##"])
        edited_texts[doc_id] = "".join(chars)
    docs = documents(spark, list(edited_texts.values()), ids=edited_texts)
    with configured(
        spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": batch_rows}
    ):
        assert removed(docs) == brute_force_remove_repeats(edited_texts)


def test_duplicate_rows_null_ids_and_empty_tables(spark):
    text = generate_text(1, 50)
    docs = documents(
        spark, [text, text, "z" + text, text, text], ids=[1, 1, 1, None, 2]
    )
    assert removed(docs) == brute_force_remove_repeats({1: text, 2: text})
    assert removed(documents(spark, [])) == {}
