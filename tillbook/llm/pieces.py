"""Encode whole texts into their n-best SentencePiece segmentations, and decode them.

A segmentation's score is the sum of its pieces' log probabilities, as in a unigram model. BPE
models are also supported: probabilities are approximated from merge ranks, so the best segmentation
may differ from the result of greedy merging. Texts are not normalized, so decoding returns exactly
what was encoded.

No piece can span two bytes that are never adjacent within a piece. Texts are split into units at
those boundaries, and each chunk's units are deduplicated before building the lattice.
"""

from functools import cache, partial
from itertools import islice, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf

from tillbook.llm.arrays import Ragged, factorize_strings, lengths_to_offsets
from tillbook.llm.batches import map_texts
from tillbook.llm.piece_lattice import Lattice, Vocabulary

_ENCODED_SCHEMA = (
    "ids array<int>, score double, round_trip boolean, alternatives "
    "array<struct<score: double, edits: array<struct<start: int, length: int, ids: array<int>>>>>"
)
_MAX_CHUNK_BYTES = 2 << 20
_DECODE_BATCH_SIZE = 256


def encode_texts(
    documents: DataFrame, vocabulary: Vocabulary, n_best: int = 4
) -> DataFrame:
    """Return ``doc_id``, the best segmentation's ``ids`` and ``score``, and its ``alternatives``.

    Alternatives are ordered best first and stored as ``edits`` that replace ``length`` of the best
    ids from offset ``start``; ``explode_segmentations`` expands them. Ties are broken
    deterministically. ``round_trip`` indicates whether the ids decode to the original text.

    Null and empty texts get no ids, a score of 0 and no alternatives. There is one output row per
    input row, including duplicates and null ids, and none for empty input. Other columns are ignored.
    """
    encode_chunk = partial(encode_portion, vocabulary=vocabulary, n_best=n_best)
    return map_texts(
        documents, encode_chunk, _ENCODED_SCHEMA, ["doc_id"], _MAX_CHUNK_BYTES
    )


def explode_segmentations(encoded: DataFrame) -> DataFrame:
    """Return one row per segmentation: ``doc_id``, 1-based ``rank``, ``score`` and ``ids``."""
    alternatives_expr = """transform(alternatives, way -> struct(way.score, aggregate(
        reverse(way.edits), ids, (so_far, edit) -> concat(
            slice(so_far, 1, edit.start),
            edit.ids,
            slice(so_far, edit.start + edit.length + 1, size(so_far))
        )) AS ids))"""
    ranked = encoded.selectExpr(
        "doc_id", f"posexplode(array(struct(score, ids)) || {alternatives_expr})"
    )
    return ranked.selectExpr("doc_id", "pos + 1 AS rank", "col.*")


def decode_ids(df: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Add a ``text`` column decoded from ``ids``.

    A null array is treated as empty. Control pieces, null ids and out-of-vocabulary ids are skipped,
    and invalid UTF-8 is replaced with U+FFFD.
    """

    @arrow_udf("string")
    def decode(ids: pa.Array) -> pa.Array:
        starts = range(0, len(ids) + 1, _DECODE_BATCH_SIZE)
        batches = (
            Ragged.of_lists(ids.slice(start, _DECODE_BATCH_SIZE)) for start in starts
        )
        byte_strings = (
            text
            for batch in batches
            for text in _ids_to_bytes(batch, vocabulary).to_pylist()
        )
        return pa.array(
            [text.decode(errors="replace") for text in byte_strings], pa.string()
        )

    return df.withColumn("text", decode("ids"))


def encode_portion(texts: pa.Array, vocabulary: Vocabulary, n_best: int) -> list:
    """Compute the output columns of ``encode_texts`` for one chunk of texts."""
    text_bytes = Ragged.of_bytes(texts)
    non_empty = text_bytes.lengths > 0
    data = np.insert(text_bytes.values, text_bytes.offsets[:-1][non_empty], ord(" "))
    text_starts = lengths_to_offsets(text_bytes.lengths + non_empty)
    is_unit_start = np.ones(len(data) + 1, bool)
    is_unit_start[1:-1] = ~vocabulary.joinable.take(
        data[:-1].astype(np.uint16) << 8 | data[1:]
    )
    is_unit_start[text_starts] = True
    unit_starts = np.flatnonzero(is_unit_start)
    distinct_units, unit_ids = factorize_strings(Ragged(data, unit_starts))
    bounds = np.searchsorted(unit_starts, text_starts)

    lattice = Lattice(vocabulary, distinct_units)
    unit_paths = lattice.best_paths.take(unit_ids)
    ids = Ragged(unit_paths.values, unit_paths.offsets[bounds])
    round_trip = pc.equal(_ids_to_bytes(ids, vocabulary), text_bytes.to_binary())

    # The n best differ from the best only in the n - 1 units with the smallest gap to second best.
    gap_ranks = np.unique(lattice.regrets, return_inverse=True)[1]
    sort_keys = gap_ranks[unit_ids] << 32 | np.arange(len(unit_ids))
    unit_scores = lattice.best_scores[unit_ids]
    find_alternatives = cache(
        partial(_find_alternative_segmentations, lattice, n_best - 1)
    )
    scores, alternatives = [], []
    for start, end in pairwise(bounds.tolist()):
        scores.append(unit_scores[start:end].sum())
        num_candidates = min(n_best - 1, end - start)
        candidates = np.sort(
            np.partition(sort_keys[start:end], num_candidates - 1)[:num_candidates]
            & 0xFFFFFFFF
        )
        edit_starts = (
            unit_paths.offsets[candidates] - unit_paths.offsets[start]
        ).tolist()
        alternatives.append(
            [
                (
                    scores[-1] - score_gap,
                    [(edit_starts[i], length, path) for i, length, path in edits],
                )
                for score_gap, edits in find_alternatives(
                    tuple(unit_ids[candidates].tolist())
                )
            ]
        )
    return [ids.to_lists(), scores, round_trip, alternatives]


def _find_alternative_segmentations(
    lattice: Lattice, count: int, chain: tuple[int, ...]
) -> list[tuple[float, list]]:
    """Return the ``count`` next-best segmentations of the units in ``chain`` as edits to the best."""
    if not chain:
        return []
    values, offsets = lattice.best_paths
    best = [
        values[offsets[unit_id] : offsets[unit_id + 1]].tolist() for unit_id in chain
    ]
    alternatives = (
        candidate for candidate in lattice.segmentations(chain) if candidate[1] != best
    )
    return [
        (
            score_gap,
            [
                (i, len(best[i]), path)
                for i, path in enumerate(paths)
                if path != best[i]
            ],
        )
        for score_gap, paths in islice(alternatives, count)
    ]


def _ids_to_bytes(ids: Ragged, vocabulary: Vocabulary) -> pa.Array:
    """Decode each list of ids to bytes, stripping the leading space added during encoding."""
    in_vocabulary = (ids.values >= 0) & (ids.values < len(vocabulary.scores))
    pieces = vocabulary.spellings.to_binary().take(
        ids.values[in_vocabulary].astype(np.int32)
    )
    data, offsets = Ragged.of_bytes(pieces)
    offsets = offsets[lengths_to_offsets(ids.sums(in_vocabulary))]
    text_starts = offsets[:-1][np.diff(offsets) > 0]
    leading_spaces = text_starts[data[text_starts] == ord(" ")]
    return Ragged(
        np.delete(data, leading_spaces),
        offsets - np.searchsorted(leading_spaces, offsets),
    ).to_binary()
