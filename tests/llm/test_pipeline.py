"""End-to-end pipeline tests on a corpus with injected test cases. The credential is fake."""

from collections import Counter

import corpus_pipeline
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    create_df,
    with_conflicting_columns,
)
from tests.llm.test_toxicity import LABELS_SCHEMA, make_toxic_text, text
from tillbook.llm.pieces import decode_ids
from tillbook.llm.queries import load_piece_vocabulary

PASSWORD = "made1up2pass"


def write_tables(folder, docs, labels):
    docs.write.parquet(f"{folder}/documents.parquet")
    create_df(docs.sparkSession, labels, LABELS_SCHEMA).write.parquet(
        f"{folder}/labels.parquet"
    )
    return str(folder)


def test_pipeline_applies_every_stage(spark, tmp_path, monkeypatch):
    labelled = [make_toxic_text(n) if n % 5 == 0 else text(n) for n in range(150)]
    injected = [
        make_toxic_text(500),
        text(1).upper(),
        text(501, f"password={PASSWORD}"),
        *EDGE_CASE_TEXTS,
    ]
    texts = [*labelled, *injected, text(2), text(502)]
    ids = [*range(len(texts) - 2), 2, None]
    sources = [("a", "b", None)[n % 3] for n in range(len(texts))]
    docs = with_conflicting_columns(
        documents(spark, texts, ids, sources), "score", "ids", "size", "node"
    )
    folder = write_tables(tmp_path, docs, [(n, int(n % 5 == 0)) for n in range(150)])

    stage_outputs = []
    original_spool = corpus_pipeline.spool
    monkeypatch.setattr(
        corpus_pipeline,
        "spool",
        lambda df: stage_outputs.append(original_spool(df)) or stage_outputs[-1],
    )
    encoded = corpus_pipeline.run(spark, folder)
    assert all(df.dtypes == docs.dtypes for df in stage_outputs[:-1])
    filtered, deduplicated, masked, mixed = (df.collect() for df in stage_outputs[:-1])

    assert Counter(r.text for r in filtered) == Counter(
        t for t in texts if "blarg" not in (t or "")
    )
    assert Counter(r.doc_id for r in filtered) - Counter(
        r.doc_id for r in deduplicated
    ) == Counter([151, 154, 155, 2, None])
    expected = {
        r.doc_id: r.text and r.text.replace(PASSWORD, "[SECRET]") for r in deduplicated
    }
    assert {r.doc_id: r.text for r in masked} == expected and "[SECRET]" in expected[
        152
    ]
    words_before, words_after = (
        sum(len((r.text or "").split()) for r in rows) for rows in (masked, mixed)
    )
    assert abs(words_after - 1.5 * words_before) <= 2
    assert all(r.n_chars == len(r.text) for r in mixed)
    decoded = decode_ids(encoded, load_piece_vocabulary()).collect()
    assert sorted((r.doc_id, r.text) for r in decoded) == sorted(
        (r.doc_id, r.text) for r in mixed
    )


def test_empty_tables(spark, tmp_path):
    assert corpus_pipeline.run(
        spark, write_tables(tmp_path, documents(spark, []), [])
    ).isEmpty()
