"""Offset-based deduplication of redelivered records, regardless of arrival order or delay."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rillwork.functions.expressions import quoted
from rillwork.plans.scratch import materialize
from rillwork.streaming.state import State

SEEN_OFFSETS = "seen_offsets"


def deduplicate_by_offset(
    df: DataFrame, state: State, position_cols: Sequence[str]
) -> DataFrame:
    """Deduplicate records within and across batches, and return the materialized result.

    `position_cols` identify a record; the last must be an integer offset. State never expires, but
    each block of 64 offsets shares one bitmask, and a batch upserts only the masks it changes.
    """
    if state.input_ended:
        return df
    *keys, offset_col = position_cols
    block_keys = [*keys, "_base"]
    bit_sql = f"shiftleft(1L, int({quoted(offset_col)} & 63))"
    offsets_df = df.withColumn("_base", F.col(offset_col).bitwiseAND(-64))
    if (seen_df := state.read(SEEN_OFFSETS, matching=offsets_df)) is None:
        with_masks_df = offsets_df.distinct().withColumn("_mask", F.expr("0L"))
    else:
        with_masks_df = (
            offsets_df.distinct().join(seen_df, block_keys, "left").fillna(0, "_mask")
        )
    unseen_df = materialize(with_masks_df.where(f"_mask & {bit_sql} = 0"))
    updated_masks = unseen_df.groupBy(*block_keys).agg(
        F.expr(f"bit_or(_mask | {bit_sql}) AS _mask")
    )
    state.upsert(SEEN_OFFSETS, updated_masks, block_keys)
    return unseen_df.select(*df.columns)
