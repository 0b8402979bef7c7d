from tests.llm.corpus import documents, create_df
from tillbook.llm.batches import sample_texts


def test_sample_respects_row_and_byte_limits_without_truncating_texts(spark):
    texts = ["a" * 40, "too long " * 20, None, "b" * 40, "b" * 40, "c" * 40, "d"]
    docs = documents(spark, texts, ids=[0, 1, 2, 3, 3, 4, 5])
    candidates = create_df(
        spark, [(n, n, n % 2) for n in range(6)], "doc_id long, priority long, odd int"
    )

    def collect_sample(max_rows, max_bytes):
        sample = sample_texts(docs, candidates, max_rows, max_bytes)
        return [(row["text"], row["odd"]) for row in sample.to_pylist()]

    assert collect_sample(6, 100) == [("a" * 40, 0), ("", 0), ("b" * 40, 1)]
    assert collect_sample(2, 1000) == [("a" * 40, 0), (texts[1], 1)]
    assert collect_sample(2, 10) == []
