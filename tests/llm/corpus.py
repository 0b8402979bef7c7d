"""Helpers for building small test corpora. All texts are synthetic."""

import random

import pyarrow as pa

SYLLABLES = "ka lo mi ren tu sa vo ne pi dal fu gor".split()
DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n",
    "one",
    "two words",
    "Ünï códe 梦 😀 \x00 end",
    "z" * 5000,
]


def generate_text(seed: int, num_words: int) -> str:
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(SYLLABLES, k=rng.randint(1, 4))) for _ in range(num_words)
    )


def create_df(spark, rows, schema: str):
    names = [column.split()[0] for column in schema.split(", ")]
    columns = {name: [row[i] for row in rows] for i, name in enumerate(names)}
    return spark.createDataFrame(pa.table(columns), schema)


def documents(spark, texts, ids=None, sources=None, langs=None):
    ids = range(len(texts)) if ids is None else ids
    lengths = [None if text is None else len(text) for text in texts]
    columns = (
        ids,
        texts,
        langs or ["en"] * len(texts),
        sources or ["web"] * len(texts),
        lengths,
    )
    return create_df(spark, list(zip(*columns)), DOCUMENTS_SCHEMA)


def with_conflicting_columns(df, *names: str):
    """Add columns to ``df`` whose names collide with those an operator uses."""
    return df.selectExpr("*", *(f"'clash' AS `{name}`" for name in names))


def reference_connected_components(nodes, edges) -> dict:
    labels = {node: node for node in nodes}
    changed = True
    while changed:
        changed = False
        for src, dst in edges:
            if labels[src] != labels[dst]:
                labels[src] = labels[dst] = min(labels[src], labels[dst])
                changed = True
    return labels
