"""Detect and redact credentials using three regex patterns and a conditional random field (CRF)."""

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import xxhash64

from tillbook.llm.arrays import Ragged
from tillbook.llm.batches import map_texts, quoted, sample_texts
from tillbook.llm.secret_examples import generate_synthetic_examples
from tillbook.llm.secret_tagger import SecretTagger, train_secret_tagger

# Maps each kind to a regex that captures the secret and the minimum length of that capture.
PATTERNS = {
    "assign": (
        r"""(?i:password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        6,
    ),
    "access": (r"(AKIA[A-Z0-9]+)", 20),
    "hex": (r"([0-9a-f]{24,})", 24),
}
TAGGER_KIND = "crf"
SECRET_KINDS = (*PATTERNS, TAGGER_KIND)
MASK = "[SECRET]"

Span = tuple[str, int, int]


def fit_tagger(
    documents: DataFrame,
    examples: int = 5000,
    sample_rows: int = 300,
    sample_bytes: int = 2 << 20,
) -> SecretTagger:
    """Train on synthetic credentials and hard negatives inserted into a bounded corpus sample."""
    priorities_df = documents.select("doc_id", xxhash64("doc_id").alias("priority"))
    texts = sample_texts(documents, priorities_df, sample_rows, sample_bytes)[
        "text"
    ].to_pylist()
    pattern_spans = (
        [span for kind in PATTERNS for span in _find_pattern_spans(kind, text)]
        for text in texts
    )
    masked_texts = map(_mask_spans, texts, pattern_spans)
    words = [word for text in masked_texts for word in text.split() if len(word) <= 40]
    return train_secret_tagger(generate_synthetic_examples(words, examples))


def find_secrets(
    documents: DataFrame, tagger: SecretTagger, whole_matches: bool = False
) -> DataFrame:
    """Return ``doc_id`` and the secret ``spans`` (``kind``, ``start``, ``end``) in each full text.

    Offsets are in code points and ``end`` is exclusive. Spans are sorted by start, then by
    ``SECRET_KINDS``. Every regex match produces a span, and tagger spans are added unless regex
    matches fully cover them. An assignment's span covers its value; with ``whole_matches`` it
    starts at the keyword.

    Null and empty texts have no spans. Each input row produces one output row, including duplicates
    and rows with a null id. Empty input returns no rows. Other columns are ignored.
    """
    spans_schema = "spans array<struct<kind: string, start: long, end: long>>"
    return map_texts(
        documents,
        lambda texts: [_find_spans(texts, tagger, whole_matches)],
        spans_schema,
        ["doc_id"],
    )


def redact_secrets(documents: DataFrame, tagger: SecretTagger) -> DataFrame:
    """Mask each secret in ``documents``, merging overlapping spans. Null text stays null."""

    def redact_batch(texts: pa.Array) -> list:
        return [list(map(_mask_spans, texts.to_pylist(), _find_spans(texts, tagger)))]

    redacted_df = map_texts(documents, redact_batch, "text string", documents.columns)
    return redacted_df.select(*map(quoted, documents.columns))


def _find_spans(
    texts: pa.Array, tagger: SecretTagger, whole_matches: bool = False
) -> list[list[Span]]:
    spans_by_row = [[] for _ in range(len(texts))]
    for kind, (pattern, _) in PATTERNS.items():
        for row in pc.indices_nonzero(
            pc.match_substring_regex(texts, pattern)
        ).to_pylist():
            spans_by_row[row] += _find_pattern_spans(
                kind, texts[row].as_py(), whole_matches
            )

    encoded = Ragged.of_bytes(texts)
    starts, ends = tagger.spans(encoded)
    rows = encoded.owner_of(starts)
    continuation_offsets = np.flatnonzero(encoded.values >> 6 == 2)
    starts, ends, doc_offsets = (
        offsets - np.searchsorted(continuation_offsets, offsets)
        for offsets in (starts, ends, encoded.offsets)
    )
    is_matched = np.zeros(doc_offsets[-1], bool)
    for doc_offset, spans in zip(doc_offsets, spans_by_row):
        for _, start, end in spans:
            is_matched[doc_offset + start : doc_offset + end] = True
    for row, start, end in zip(rows, starts, ends):
        if not is_matched[start:end].all():
            spans_by_row[row].append(
                (
                    TAGGER_KIND,
                    int(start - doc_offsets[row]),
                    int(end - doc_offsets[row]),
                )
            )
    return [
        sorted(spans, key=lambda span: (span[1], SECRET_KINDS.index(span[0])))
        for spans in spans_by_row
    ]


def _find_pattern_spans(
    kind: str, text: str, whole_matches: bool = False
) -> Iterator[Span]:
    pattern, min_length = PATTERNS[kind]
    for match in re.finditer(pattern, text, re.ASCII):
        if len(match[1]) >= min_length:
            yield kind, *match.span(0 if whole_matches else 1)


def _mask_spans(text: str | None, spans: list[Span]) -> str | None:
    if not spans:
        return text
    parts, cursor = [], 0
    for _, start, end in sorted(spans, key=lambda span: span[1]):
        if start > cursor or not parts:
            parts += [text[cursor:start], MASK]
        cursor = max(cursor, end)
    return "".join([*parts, text[cursor:]])
