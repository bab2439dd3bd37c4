"""Mix sources to target weights, interleaved so that any contiguous range preserves those weights.

Each source's documents are shuffled, concatenated and split into fixed-size blocks. Slot i of the
mix maps to the i-th point of a golden-ratio sequence and is assigned to the source whose cumulative
weight interval contains that point. A source's n-th slot is then joined to its n-th shuffled block.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rillwork.llm.corpus import (
    join_document_results,
    document_key,
    repartition_small_input,
    unique_column_name,
    word_count,
)
from rillwork.llm.staging import stored
from rillwork.plans.joins import lookup_join
from rillwork.session import int_setting

_GOLDEN_FRACTION = (math.sqrt(5) - 1) / 2
_CHUNKS_PER_TASK = 4


@dataclass(frozen=True)
class MixPlan:
    """The document segments selected for a mix, and their order.

    `documents` has `doc_id`, `document`, `source`, `size`, `source_size` and the source's `target`.
    `pieces` has one row per segment: `length` tokens of a `document`, from token `start`, placed at
    `block_offset` within the block at `slot`. `epoch` is the pass number over its `source`.
    """

    documents: DataFrame
    pieces: DataFrame


def plan_source_mix(
    sizes: DataFrame,
    weights: DataFrame,
    total_tokens: int | None = None,
    max_epochs: int = 3,
    block_tokens: int = 2048,
    seed: int = 0,
) -> MixPlan:
    """Plan a mix of `total_tokens` (default: the corpus size) from the output of `document_sizes`.

    `weights` has `source` and `weight` columns. Null is a valid source, and sources without a
    positive weight are excluded. Each target is capped at `max_epochs` times the source size, with
    the excess redistributed by weight. Targets are met to the nearest token, so a source's last
    block may be partial and its last document truncated. The plan is deterministic for a given seed
    and input, regardless of partitioning. Empty input produces an empty mix.
    """
    if min(max_epochs, block_tokens) < 1:
        raise ValueError("max_epochs and block_tokens must be positive")
    sizes = sizes.withColumn("origin", F.struct("source"))
    sources = stored(
        _assign_quotas(
            _allocate_token_targets(sizes, weights, total_tokens, max_epochs),
            block_tokens,
        )
    )
    documents = lookup_join(sizes, sources, ["origin"])
    pieces = _split_into_blocks(documents, block_tokens, seed)
    return MixPlan(
        documents.select(
            "doc_id", "document", "source", "size", "source_size", "target"
        ),
        pieces.join(_schedule_blocks(sources, block_tokens, seed), "block").drop(
            "block"
        ),
    )


def document_sizes(docs: DataFrame, size: Column | None = None) -> DataFrame:
    """Return `doc_id`, `document`, `source` and `size` (default: word count) for each document.

    Rows are deduplicated by id, text and source, and null ids are allowed. Null or negative sizes
    become 0, and those documents are never selected. Other columns are ignored. Texts are never
    truncated, and empty input produces an empty result.
    """
    size = F.greatest(word_count() if size is None else size.cast("long"), F.lit(0))
    columns = ["doc_id", document_key().alias("document"), "source", size.alias("size")]
    return stored(repartition_small_input(docs).select(*columns).distinct())


def select_mixed_documents(docs: DataFrame, mix: MixPlan) -> DataFrame:
    """Return whole documents in mix order, once per epoch in which they are selected.

    A document truncated by its source's target is included if at least half of it is selected.
    """
    epoch_usage = mix.pieces.groupBy("document", "source", "size", "epoch").agg(
        F.min(F.struct("slot", "block_offset")).alias("place"),
        F.sum("length").alias("taken"),
    )
    positions = stored(
        epoch_usage.where("2 * taken >= size").select("document", "source", "place")
    )
    position_col = unique_column_name(docs, "turn")
    selected = join_document_results(docs, positions, position_col, "inner").where(
        F.col(position_col).source.eqNullSafe(F.col("source"))
    )
    # Duplicate rows share a position, so one shuffle handles both ordering and deduplication.
    partitioned = selected.withColumn(
        position_col, F.col(position_col)["place"]
    ).repartitionByRange(position_col)
    return (
        partitioned.dropDuplicates([position_col])
        .sortWithinPartitions(position_col)
        .drop(position_col)
    )


def golden_stride(n_slots: int) -> int:
    """Return the stride near the golden section of `n_slots` that covers all slots most evenly.

    A stride coprime with `n_slots` makes the points a permutation, so every source gets exactly its
    quota. Small continued fraction terms give a low-discrepancy sequence.
    """

    def sum_continued_fraction_terms(stride: int) -> float:
        dividend, term_sum = n_slots, 0
        while stride:
            term_sum, dividend, stride = (
                term_sum + dividend // stride,
                stride,
                dividend % stride,
            )
        return term_sum if dividend == 1 else math.inf

    nearest = round(n_slots * _GOLDEN_FRACTION)
    strides = range(max(1, nearest - 200), nearest + 200)
    return min(
        strides,
        key=lambda stride: (
            sum_continued_fraction_terms(stride),
            abs(stride - nearest),
        ),
    )


def _allocate_token_targets(
    sizes: DataFrame, weights: DataFrame, total_tokens: int | None, max_epochs: int
) -> DataFrame:
    """Allocate the token budget by weight. The global windows process only one row per source."""
    source_weights = weights.groupBy(F.struct("source").alias("origin")).agg(
        F.sum("weight").alias("weight")
    )
    sources = sizes.groupBy("origin").agg(F.sum("size").alias("source_size"))
    weight = F.greatest(F.col("weight").cast("double"), F.lit(0.0))
    cap = F.when(weight > 0, max_epochs * F.col("source_size")).otherwise(0)

    # Sources reach their caps in this order. Each row computes the tokens per unit of weight for
    # the remaining sources, assuming all earlier ones are capped. The true rate is the maximum.
    cap_window = Window.orderBy(F.try_divide(cap, weight), "origin")
    full_window = cap_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    budget = (
        F.sum("source_size").over(full_window)
        if total_tokens is None
        else F.lit(total_tokens)
    )
    reverse_window = Window.orderBy(F.try_divide(cap, weight).desc(), F.desc("origin"))
    rate = F.try_divide(
        budget - F.sum(cap).over(cap_window) + cap, F.sum(weight).over(reverse_window)
    )
    target = F.least(cap.cast("double"), weight * F.max("rate").over(full_window))
    source_rates = sources.join(source_weights, "origin", "left").withColumn(
        "rate", rate
    )
    return source_rates.select("origin", "source_size", target.alias("target"))


def _assign_quotas(targets: DataFrame, block_tokens: int) -> DataFrame:
    """Assign each source an integer token quota and a range of block ids that covers it."""
    n_blocks = F.expr(f"(quota + {block_tokens - 1}) div {block_tokens}")
    end_block = F.sum(n_blocks).over(Window.orderBy("origin"))
    return targets.withColumn("quota", F.round("target").cast("long")).withColumns(
        {"first_block": end_block - n_blocks, "end_block": end_block}
    )


def _split_into_blocks(documents: DataFrame, block_tokens: int, seed: int) -> DataFrame:
    doc_epochs = documents.where("size > 0 AND quota > 0").withColumn(
        "epoch", F.explode(F.expr("sequence(0, int((quota - 1) div source_size))"))
    )
    sort_key = _deterministic_random(seed, "epoch", "document")
    block_starts = F.expr(
        f"sequence(begin - begin % {block_tokens}, end - 1, {block_tokens})"
    )
    return (
        _with_prefix_sum(
            doc_epochs, ["first_block", "epoch"], sort_key, ["document"], F.col("size")
        )
        .withColumn("begin", F.expr("epoch * source_size + before"))
        .where("begin < quota")
        .withColumn("end", F.expr("least(begin + size, quota)"))
        .withColumn("edge", F.explode(block_starts))
        .selectExpr(
            f"first_block + edge div {block_tokens} AS block",
            "greatest(begin - edge, 0) AS block_offset",
            "doc_id",
            "document",
            "source",
            "size",
            "epoch",
            "greatest(edge - begin, 0) AS start",
            f"least(end, edge + {block_tokens}) - greatest(begin, edge) AS length",
        )
    )


def _schedule_blocks(sources: DataFrame, block_tokens: int, seed: int) -> DataFrame:
    """Return the `block` assigned to each `slot`."""
    n_slots = sources.agg(F.max("end_block")).first()[0] or 0
    point = F.col("id").cast("decimal(19,0)") * golden_stride(n_slots) % max(n_slots, 1)
    slots = sources.sparkSession.range(n_slots).select(
        "id", point.cast("long").alias("point")
    )

    # Match each point to its source with a binned range join.
    bin_width = n_slots // _chunk_count(sources) + 1
    source_bins = sources.where("quota > 0").selectExpr(
        "*",
        f"explode(sequence(first_block div {bin_width}, (end_block - 1) div {bin_width})) AS cell",
    )
    points = lookup_join(
        slots.withColumn("cell", F.expr(f"point div {bin_width}")),
        source_bins,
        ["cell"],
    )
    points = points.where("point >= first_block AND point < end_block")

    def rank_within_source(
        sort_key: Column, output_col: str, value_col: str
    ) -> DataFrame:
        ranked = _with_prefix_sum(
            points, ["first_block"], sort_key, [value_col], F.lit(1)
        )
        return ranked.select(
            "first_block", "before", F.col(value_col).alias(output_col)
        )

    # A source's points are also its block ids. Blocks are shuffled within each epoch.
    epoch = F.expr(f"(point - first_block) * {block_tokens} div source_size")
    block_order = (epoch + _deterministic_random(seed, "point")) / F.ceil(
        F.col("quota") / F.col("source_size")
    )
    return (
        rank_within_source(F.col("id") / max(n_slots, 1), "slot", "id")
        .join(
            rank_within_source(block_order, "block", "point"), ["first_block", "before"]
        )
        .select("slot", "block")
    )


def _deterministic_random(seed: int, *columns: str) -> Column:
    """Return a pseudorandom value in [0, 1] that depends only on the seed and the columns."""
    return F.xxhash64(F.lit(seed), *columns) / 2.0**64 + 0.5


def _with_prefix_sum(
    df: DataFrame,
    keys: Sequence[str],
    sort_key: Column,
    tiebreakers: Sequence[str],
    value: Column,
) -> DataFrame:
    """Add `before`, the exclusive prefix sum of `value` per key. `sort_key` must be in [0, 1].

    Each key's rows are split into chunks by `sort_key`, so a large source is spread across tasks.
    """
    df = df.withColumn("chunk", F.floor(sort_key * _chunk_count(df)))
    chunk_totals = df.groupBy(*keys, "chunk").agg(F.sum(value).alias("total"))
    running_total = F.sum("total").over(Window.partitionBy(*keys).orderBy("chunk"))
    chunk_offsets = chunk_totals.select(
        *keys, "chunk", (running_total - F.col("total")).alias("carry")
    )
    chunk_window = Window.partitionBy(*keys, "chunk").orderBy(sort_key, *tiebreakers)
    chunk_running_total = F.sum(value).over(
        chunk_window.rowsBetween(Window.unboundedPreceding, 0)
    )
    return df.join(chunk_offsets, [*keys, "chunk"]).withColumn(
        "before", F.col("carry") + chunk_running_total - value
    )


def _chunk_count(df: DataFrame) -> int:
    return _CHUNKS_PER_TASK * int_setting(
        df.sparkSession, "spark.sql.shuffle.partitions", 200
    )
