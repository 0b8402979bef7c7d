"""Mix corpus sources according to target weights, in blocks of a fixed number of words.

Each source's words are packed contiguously into blocks. For every output shard, the number of slots
per source is sampled from a multinomial distribution. A source's slots are numbered across shards,
and a keyed permutation maps each number to a block index, so blocks are sampled without replacement
within an epoch. Only the final step, a join on that index, moves any text.

Sources stay in a DataFrame throughout, so there can be as many sources as documents.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    asc_nulls_last,
    bround,
    coalesce,
    col,
    collect_list,
    concat_ws,
    count_if,
    explode,
    expr,
    flatten,
    floor,
    get,
    greatest,
    inline,
    least,
    lit,
    regexp_count,
    regexp_extract_all,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
)

from tillbook.llm.arrays import concat_ranges, splitmix64
from tillbook.llm.batches import column_to_numpy, deduplicate_by_key, quoted
from tillbook.operators.joins import Lookup, join_lookups, join_null_safe
from tillbook.operators.running import running_totals
from tillbook.session import get_shuffle_partitions
from tillbook.sources.scratch import spool
from tillbook.sources.tables import create_small_dataframe

WORD_PATTERN = r"[^\x20\x09-\x0D]+"

Weights = Mapping[str | None, float] | Sequence[float]

_SLOTS_SCHEMA = (
    "shard long, slot long, source_no long, epoch long, block long, room long"
)
_SHARDS_PER_GROUP = 16
_FEISTEL_ROUNDS = 4


@dataclass(frozen=True)
class MixPlan:
    """An assignment of document word spans to training blocks.

    ``sizes`` has columns ``doc_id``, ``source``, ``size``, ``source_size`` and ``target``. Each row
    of ``pieces`` places ``words`` words of ``doc_id``, starting at ``first_word``, at word offset
    ``at`` of the block in ``slot`` of ``shard``, for the given ``epoch`` of their source.
    """

    documents: DataFrame
    sizes: DataFrame
    pieces: DataFrame

    def taken(self) -> DataFrame:
        """Return ``sizes`` with ``taken``, the words sampled per document, including repeats."""
        parts = self.blocks().selectExpr(
            "inline(arrays_zip(doc_ids, doc_words)) AS (doc_id, n)"
        )
        totals = parts.groupBy("doc_id").agg(F.sum("n").alias("taken"))
        return self.sizes.join(totals, "doc_id", "left").fillna(0, "taken")

    def blocks(self) -> DataFrame:
        """Build the training blocks: ``shard``, ``slot``, ``source``, ``tokens`` and ``doc_ids``.

        ``doc_words`` holds the number of tokens from each document, aligned with ``doc_ids``.
        """
        pieces_by_doc = self.pieces.groupBy("doc_id").agg(
            collect_list(struct("*")).alias("pieces")
        )
        words = regexp_extract_all("text", lit(WORD_PATTERN), 0).alias("all_words")
        texts = self.documents.select("doc_id", "source", "text").join(
            pieces_by_doc, "doc_id"
        )
        # Words contain no spaces, so shuffle them as one string, which is far smaller than an array.
        pieces_with_text = transform(
            "pieces", lambda p: p.withField("text", concat_ws(" ", _slice_words(p)))
        )
        parts = texts.select("source", "pieces", words).select(
            "source", inline(pieces_with_text)
        )
        sorted_parts = sort_array(collect_list(struct("at", "doc_id", "text"))).alias(
            "parts"
        )
        blocks = parts.groupBy("shard", "slot", "source").agg(sorted_parts)
        return blocks.selectExpr(
            "*", "transform(parts, p -> split(p.text, ' ')) words"
        ).selectExpr(
            "shard",
            "slot",
            "source",
            "flatten(words) AS tokens",
            "parts.doc_id AS doc_ids",
            "transform(words, part -> size(part)) AS doc_words",
        )

    def as_documents(self) -> DataFrame:
        """Return the mix in the schema of ``documents``, one row per sampled document and epoch.

        Fully sampled texts are unchanged; partially sampled ones contain only the sampled words.
        """
        spans = sort_array(collect_list(struct("first_word", "words"))).alias("spans")
        doc_epochs = self.pieces.groupBy("doc_id", "epoch").agg(
            spans, (F.sum("words") == F.max("size")).alias("is_whole")
        )
        columns = self.documents.columns
        rows = self.documents.select(
            "doc_id", struct(*map(quoted, columns)).alias("row")
        )
        words_with_whitespace = regexp_extract_all(
            "row.text", lit(WORD_PATTERN + r"[\x20\x09-\x0D]*"), 0
        )
        joined = rows.join(doc_epochs, "doc_id").select(
            "*",
            explode(array(when(~col("is_whole"), words_with_whitespace))).alias(
                "all_words"
            ),
        )
        partial_text = array_join(flatten(transform("spans", _slice_words)), "")
        text = when(col("is_whole"), col("row.text")).otherwise(partial_text)
        return joined.select(col("row").withField("text", text).alias("row")).select(
            "row.*"
        )


def _slice_words(piece: Column) -> Column:
    return F.slice(
        "all_words", piece["first_word"].cast("int") + 1, piece["words"].cast("int")
    )


def mix_sources(
    documents: DataFrame,
    weights: Weights,
    budget: float = 1.0,
    max_epochs: float = 2.0,
    block_words: int = 1024,
    shard_blocks: int = 4096,
    seed: int = 0,
) -> MixPlan:
    """Plan a mix of ``budget`` times the words in ``documents`` (``doc_id``, ``source``, ``text``).

    ``weights`` maps sources to weights; omitted sources get zero. A list of weights is assigned
    cyclically to the sources in code point order, nulls last. No source is read more than
    ``max_epochs`` times. Each source's last block is truncated to meet its target to the nearest word.

    A null source is treated as its own source. Null or empty texts have no words and are never
    sampled. Rows with a null id are dropped and the rest are deduplicated by id. Empty input produces
    an empty mix. The result is deterministic for a given input and seed.
    """
    version = xxhash64("text", "source")
    size = coalesce(regexp_count("text", lit(WORD_PATTERN)), lit(0)).cast("long")
    word_counts = documents.select(
        "doc_id", "source", size.alias("size"), version.alias("version")
    )
    word_counts = spool(
        deduplicate_by_key(word_counts, "doc_id", "version").drop("version")
    )

    totals = spool(
        word_counts.groupBy("source").agg(F.sum("size").alias("source_size"))
    )
    sources = with_targets(spool(_with_weights(totals, weights)), budget, max_epochs)
    sizes = join_lookups(
        word_counts, Lookup(sources, ["source"], "inner", match_nulls=True)
    )

    # Force a sort-merge join: Spark estimates as few slots as sources and would broadcast them.
    slots = _assign_slots(sources, max_epochs, block_words, shard_blocks, seed).hint(
        "merge"
    )
    pieces = (
        _pack_documents(sizes, block_words, seed)
        .join(slots, ["source_no", "block"])
        .withColumn("words", least("words", col("room") - col("at")))
        .filter("words > 0")
    )
    return MixPlan(
        deduplicate_by_key(documents, "doc_id", version),
        sizes.select("doc_id", "source", "size", "source_size", "target"),
        pieces.select(
            "shard", "slot", "at", "epoch", "doc_id", "size", "first_word", "words"
        ),
    )


def _with_weights(totals: DataFrame, weights: Weights) -> DataFrame:
    """Add each source's ``source_no`` (code point order, nulls last) and ``weight``."""
    ranked = running_totals(totals, [asc_nulls_last("source")], {"sources": lit(1)})
    sources = ranked.selectExpr(*totals.columns, "running_sources - 1 AS source_no")
    if isinstance(weights, Mapping):
        source_weights = ((name, float(weight)) for name, weight in weights.items())
        source_weights = create_small_dataframe(
            totals.sparkSession,
            source_weights,
            {"source": "string", "weight": "double"},
        )
        return join_null_safe(sources, source_weights, ["source"], "left").fillna(
            0, "weight"
        )
    weight_index = (col("source_no") % len(weights)).cast("int")
    return sources.withColumn("weight", get(lit([*map(float, weights)]), weight_index))


def with_targets(sources: DataFrame, budget: float, max_epochs: float) -> DataFrame:
    """Add each source's ``target`` word count, computed from ``source_size`` and ``weight``.

    The budget is allocated by weight. Any excess over a source's cap is redistributed among the
    others until no additional source exceeds its cap. Each iteration runs one aggregation.
    """
    cap = col("source_size") * float(max_epochs)
    weight = col("weight")
    allocation, prev_num_capped = lit(0.0), -1
    while True:
        exceeds_cap = allocation > cap
        num_capped, remaining_words, remaining_weight = sources.agg(
            count_if(exceeds_cap),
            F.sum("source_size") * float(budget)
            - F.sum(when(exceeds_cap, cap).otherwise(0)),
            F.sum(when(~exceeds_cap, weight)),
        ).first()
        if num_capped <= prev_num_capped or not remaining_weight:
            return sources.withColumn("target", least(cap, allocation))
        allocation = weight * remaining_words / remaining_weight
        prev_num_capped = num_capped


def _pack_documents(sizes: DataFrame, block_words: int, seed: int) -> DataFrame:
    """Pack each source's documents into blocks in random order, one row per document and block."""
    non_empty = sizes.filter("size > 0").select("doc_id", "source_no", "size")
    order = [xxhash64("doc_id", lit(seed)), "doc_id"]
    doc_offsets = running_totals(
        non_empty, order, {"size": col("size")}, ["source_no"]
    ).selectExpr(
        *non_empty.columns, "running_size - size AS start", "running_size AS stop"
    )
    blocks_expr = f"explode(sequence(start div {block_words}, (stop - 1) div {block_words})) AS block"
    block_start = col("block") * block_words
    span_start = greatest("start", block_start)
    span_stop = least("stop", block_start + block_words)
    return doc_offsets.selectExpr("*", blocks_expr).withColumns(
        {
            "first_word": span_start - col("start"),
            "at": span_start - block_start,
            "words": span_stop - span_start,
        }
    )


def _assign_slots(
    sources: DataFrame,
    max_epochs: float,
    block_words: int,
    shard_blocks: int,
    seed: int,
) -> DataFrame:
    """Assign a ``block`` and a word capacity (``room``) to every ``slot`` of every ``shard``.

    The block draws of all sources are numbered consecutively and distributed round-robin across
    small shard groups (the ``hand`` column). Each group therefore has a bounded size, holds its
    share of every source to within one block, and can be filled independently.
    """

    def block_count_expr(words_expr: str) -> str:
        return f"(({words_expr}) + {block_words - 1}) div {block_words}"

    quota = least(bround("target").cast("long"), floor(col("source_size") * max_epochs))
    active_sources = sources.select(
        "source_no", "source_size", quota.alias("quota")
    ).filter("quota > 0")
    draws_expr = f"(quota div source_size) * ({block_count_expr('source_size')}) + {block_count_expr('quota % source_size')}"
    draw_ranges = running_totals(
        active_sources, ["source_no"], {"draws": expr(draws_expr)}
    ).selectExpr(
        *active_sources.columns,
        f"running_draws - ({draws_expr}) AS start",
        "running_draws AS stop",
        "total_draws",
        f"ceil(total_draws / {_SHARDS_PER_GROUP * shard_blocks}) AS hands",
    )
    group_ids_expr = "transform(sequence(start, least(stop, start + hands) - 1), draw -> draw % hands)"
    assignments = draw_ranges.selectExpr("*", f"explode({group_ids_expr}) AS hand")
    groups = assignments.repartition(
        get_shuffle_partitions(sources.sparkSession), "hand"
    ).groupBy("hand")
    return groups.applyInArrow(
        lambda group: _fill_shard_group(group, block_words, shard_blocks, seed),
        _SLOTS_SCHEMA,
    )


def _fill_shard_group(
    group: pa.Table, block_words: int, shard_blocks: int, seed: int
) -> pa.Table:
    """Fill one group's slots, shard by shard. Adjacent groups may each fill part of a shard."""
    group = group.sort_by("source_no")
    group_id, num_groups, total_draws = (
        group[name][0].as_py() for name in ("hand", "hands", "total_draws")
    )

    def count_assigned(num_draws, group_bound: int):
        """Count how many of the first ``num_draws`` draws go to groups below ``group_bound``."""
        return num_draws // num_groups * group_bound + np.minimum(
            num_draws % num_groups, group_bound
        )

    start = column_to_numpy(group, "start")
    stop = column_to_numpy(group, "stop")
    next_draw, end_draw = (
        count_assigned(stop, bound) - count_assigned(start, bound)
        for bound in (group_id, group_id + 1)
    )
    shard, slot = np.divmod(
        np.arange(
            count_assigned(total_draws, group_id),
            count_assigned(total_draws, group_id + 1),
        ),
        shard_blocks,
    )
    rng = np.random.default_rng([seed, group_id])
    samples = []
    for num_slots in np.bincount(shard - shard[0]):
        counts = _sample_capped_multinomial(rng, num_slots, end_draw - next_draw)
        shard_draws = [
            np.repeat(np.arange(len(group)), counts),
            concat_ranges(next_draw, counts),
        ]
        samples.append(rng.permutation(shard_draws, axis=1))
        next_draw += counts

    row, draw = np.hstack(samples)
    source, size, quota = (
        column_to_numpy(group, name)[row]
        for name in ("source_no", "source_size", "quota")
    )
    epoch, index_in_epoch = np.divmod(draw, -(-size // block_words))
    key = splitmix64(
        splitmix64((source << 24 | epoch).view(np.uint64)) + np.uint64(seed)
    )
    return pa.table(
        {
            "shard": shard,
            "slot": slot,
            "source_no": source,
            "epoch": epoch,
            "block": permute_indices(index_in_epoch, size // block_words, key),
            "room": np.minimum(
                quota - epoch * size - index_in_epoch * block_words, block_words
            ),
        }
    )


def _sample_capped_multinomial(
    rng: np.random.Generator, places: int, caps: np.ndarray
) -> np.ndarray:
    """Sample per-source counts for ``places`` slots, resampling any excess over ``caps``."""
    counts = np.zeros_like(caps)
    while num_unfilled := places - counts.sum():
        available = caps - counts
        counts += np.minimum(
            rng.multinomial(num_unfilled, available / available.sum()), available
        )
    return counts


def permute_indices(
    index: np.ndarray, count: np.ndarray, key: np.ndarray
) -> np.ndarray:
    """Map ``index`` through the permutation of ``range(count)`` selected by ``key``.

    Uses cycle walking: a Feistel network over the next power of four is applied until the value is
    in range. An out-of-range index, which is a source's partial last block, is returned unchanged.
    """
    permuted = index.astype(np.uint64)
    half_bits = ((np.frexp(count)[1] + 1) // 2).astype(np.uint64)
    pending = np.flatnonzero(index < count)
    while len(pending):
        bits = half_bits[pending]
        mask = (np.uint64(1) << bits) - 1
        left = permuted[pending] >> bits
        right = permuted[pending] & mask
        for round_index in range(_FEISTEL_ROUNDS):
            left, right = right, left ^ (
                splitmix64(key[pending] + (right << 2 | round_index)) & mask
            )
        permuted[pending] = left << bits | right
        pending = pending[permuted[pending] >= count[pending]]
    return permuted.view(np.int64)
