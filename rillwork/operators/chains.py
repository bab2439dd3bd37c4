"""Resolve chains of linked rows to their terminal rows using pointer jumping."""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rillwork.functions.expressions import quoted
from rillwork.plans.joins import lookup_join
from rillwork.plans.scratch import materialize, materialize_as_table

# Each jump doubles the distance covered, so only a cycle could exceed this limit.
_MAX_JUMPS = 48


def resolve_chains(
    df: DataFrame, row_id: str, link_col: str, payload: Column
) -> DataFrame:
    """Add `last`, the payload of each chain's terminal row, and `hops`, the distance to that row.

    `link_col` holds null or the id of another row, and links must be acyclic. Each task first
    resolves links within each Arrow batch, which covers most of them when linked rows are
    co-located. Only the targets of cross-batch links are then self-joined, doubling the distance
    covered on every iteration.
    """
    initial = df.withColumns(
        {"last": payload, "hops": F.expr("0L"), "_exit": F.col(link_col)}
    )
    local = materialize(
        initial.mapInArrow(partial(_resolve_within_batches, row_id), initial.schema)
    )
    target_ids = local.where("_exit IS NOT NULL").select(F.col("_exit").alias(row_id))
    if target_ids.isEmpty():
        return local.drop("_exit")

    lookup = local.select(row_id, "last", "hops", "_exit").join(
        target_ids.distinct(), row_id, "semi"
    )
    for _ in range(_MAX_JUMPS):
        lookup = materialize_as_table(lookup)
        if lookup.where("_exit IS NOT NULL").isEmpty():
            return _jump_pointers(local, lookup, row_id).drop("_exit")
        lookup = _jump_pointers(lookup, lookup, row_id)
    raise ValueError("the links form a cycle")


def _jump_pointers(df: DataFrame, lookup: DataFrame, row_id: str) -> DataFrame:
    """Advance each unresolved chain by joining it to the `lookup` row that `_exit` points to."""
    targets = lookup.selectExpr(
        f"{quoted(row_id)} AS _exit", "struct(last, hops, _exit) AS _onward"
    )
    extended = lookup_join(
        df.where("_exit IS NOT NULL"), targets, ["_exit"], "left"
    ).withColumns(
        {
            "last": F.col("_onward.last"),
            "hops": F.expr("hops + 1 + _onward.hops"),
            "_exit": F.col("_onward._exit"),
        }
    )
    return df.where("_exit IS NULL").unionByName(extended.drop("_onward"))


def _resolve_within_batches(
    row_id: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        targets = pc.index_in(batch["_exit"], batch[row_id]).fill_null(-1).to_numpy()
        hops = (targets >= 0).astype(np.int64)
        pointers = np.where(targets >= 0, targets, np.arange(batch.num_rows))
        for _ in range(batch.num_rows.bit_length()):
            hops = hops + hops[pointers]
            pointers = pointers[pointers]
        columns = dict(zip(batch.column_names, batch.columns))
        columns.update(
            last=batch["last"].take(pointers),
            hops=hops,
            _exit=batch["_exit"].take(pointers),
        )
        yield pa.record_batch(columns)
