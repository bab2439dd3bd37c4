"""Range partitioning of a hot key's ordered rows into contiguous slices of similar size.

Unlike salting, slicing preserves row order: all rows in a slice precede those in the key's
next slice. Split points are sampled, so they adapt to data that is unevenly distributed over
time. They affect only how rows are partitioned, never the result.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rillwork.functions.expressions import quoted
from rillwork.plans.skew import KeyLoad, is_small_input, measure_key_load

HOT_KEY = "_hot_key"
SLICE = "_slice"
IS_HOT = f"{HOT_KEY} IS NOT NULL"

_SAMPLES_PER_SLICE = 16
_EXACT_JSON_TIMES = {
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
}


@dataclass(frozen=True)
class SlicedRows:
    """Rows tagged with a `_hot_key` index and `_slice` ID, both null if the key is not split.

    Slice IDs are unique across keys, and `ranges` holds the IDs for each hot key. The slice
    count is a small multiple of the number of shuffle partitions, regardless of data size,
    so a table with one row per slice is safe to broadcast. A slice may be empty.
    `tasks` is the number of tasks that the slices were sized for.
    """

    rows: DataFrame
    ranges: tuple[range, ...] = ()
    tasks: int | None = None


def slice_hot_keys(
    df: DataFrame, keys: Sequence[str], order_cols: Sequence[str], slices_per_task: int
) -> SlicedRows:
    """Slice keys that exceed a task's fair share. With no `keys`, all rows form one hot key."""
    key_load = None if is_small_input(df) else measure_key_load(df, keys)
    hot_keys = (
        _sample_split_points(df, keys, order_cols, key_load, slices_per_task)
        if key_load and key_load.heavy
        else None
    )
    if not hot_keys:
        # Unkeyed input only gets here if it is small, but a literal would still make Spark warn.
        null_slice_sql = "int(NULL)" if keys else "explode(array(int(NULL)))"
        unsliced_df = df.selectExpr(
            "*", f"int(NULL) AS {HOT_KEY}", f"{null_slice_sql} AS {SLICE}"
        )
        return SlicedRows(unsliced_df)

    split_points_by_key = hot_keys["_cuts"].to_pylist()
    if any(len(set(positions)) < len(positions) for positions in split_points_by_key):
        # Duplicates of one record fill a slice and cannot be split, so deduplicate first.
        df = df.dropDuplicates([*keys, *order_cols])

    split_points, slice_ranges = [], []
    for key_index, positions in enumerate(split_points_by_key):
        first_slice = len(split_points) + key_index
        split_points += [
            f'{{"key":{key_index},"at":{position}}}'
            for position in dict.fromkeys(positions)
        ]
        slice_ranges.append(range(first_slice, len(split_points) + key_index + 1))
    indexed_df = _with_slice_index(
        _with_hot_key_index(df, hot_keys.select(list(keys))), order_cols, split_points
    )
    # Use a generator so Spark does not inline the binary search into filters on the slice column.
    slice_id_sql = f"explode(array(_cuts_below + {HOT_KEY})) AS {SLICE}"
    sliced_df = indexed_df.selectExpr(*map(quoted, df.columns), HOT_KEY, slice_id_sql)
    return SlicedRows(sliced_df, tuple(slice_ranges), key_load.tasks)


def _sample_split_points(
    df: DataFrame,
    keys: Sequence[str],
    order_cols: Sequence[str],
    key_load: KeyLoad,
    slices_per_task: int,
) -> pa.Table:
    """Return each hot key with its ascending split points as JSON, using a fixed-size sample."""
    rows_per_slice = key_load.slice_rows(slices_per_task)
    stride = min(_SAMPLES_PER_SLICE, rows_per_slice)
    sample_df = (
        df.where(key_load.bucket.isin(list(key_load.heavy)))
        .select(*keys, F.expr(f"{_sort_key_sql(order_cols)} AS _position"))
        .sample(stride / rows_per_slice, seed=0)
    )
    positions_sql = "sort_array(collect_list(_position))"
    split_points = F.expr(
        f"filter({positions_sql}, (_, i) -> mod(i + 1, {stride}) = 0)"
    )
    split_points_json = F.transform(
        split_points, lambda point: F.to_json(point, _EXACT_JSON_TIMES)
    )
    split_points_df = sample_df.groupBy(*keys).agg(split_points_json.alias("_cuts"))
    # Heavy buckets also contain non-hot keys. Do not split keys with under half a task's share.
    return split_points_df.where(f"2 * size(_cuts) >= {slices_per_task}").toArrow()


def _with_hot_key_index(df: DataFrame, hot_keys: pa.Table) -> DataFrame:
    """Add the index of each row's key in `hot_keys`, or null if the key is not hot."""
    keys = hot_keys.column_names
    if not keys:
        return df.withColumn(HOT_KEY, F.expr("explode(array(0))"))
    lookup_columns = {f"_hot{i}": hot_keys[key] for i, key in enumerate(keys)}
    lookup_columns[HOT_KEY] = pa.array(range(hot_keys.num_rows), pa.int32())
    join_condition = " AND ".join(
        f"{quoted(key)} <=> _hot{i}" for i, key in enumerate(keys)
    )
    hot_keys_df = df.sparkSession.createDataFrame(pa.table(lookup_columns))
    return df.join(F.broadcast(hot_keys_df), F.expr(join_condition), "left")


def _with_slice_index(
    df: DataFrame, order_cols: Sequence[str], split_points: Sequence[str]
) -> DataFrame:
    """Count the split points below each row by binary search, resolving one bit per step."""
    dtypes = dict(df.dtypes)
    fields = ", ".join(f"c{i}: {dtypes[name]}" for i, name in enumerate(order_cols))
    search_key_type = f"struct<key: int, at: struct<{fields}>>"
    search_key_sql = (
        f"CAST(struct({HOT_KEY}, {_sort_key_sql(order_cols)}) AS {search_key_type})"
    )
    df = df.selectExpr(
        "*",
        f"if({HOT_KEY} IS NULL, NULL, {search_key_sql}) AS _place",
        "0 AS _cuts_below",
    )
    for bit in reversed(range(len(split_points).bit_length())):
        midpoints = F.lit(
            "[" + ",".join(split_points[2**bit - 1 :: 2 ** (bit + 1)]) + "]"
        )
        midpoints = F.from_json(
            midpoints, f"array<{search_key_type}>", _EXACT_JSON_TIMES
        )
        next_bit = F.when(
            F.get(midpoints, "_cuts_below") < F.col("_place"), 1
        ).otherwise(0)
        df = df.withColumn("_cuts_below", F.expr("2 * _cuts_below") + next_bit)
    return df


def _sort_key_sql(order_cols: Sequence[str]) -> str:
    return (
        "struct("
        + ", ".join(f"{quoted(name)} AS c{i}" for i, name in enumerate(order_cols))
        + ")"
    )
