"""Single-pass backtesting of a parameter grid against historical data."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def count_hits(
    df: DataFrame,
    keys: Sequence[str],
    param_names: Sequence[str],
    grid: Mapping[tuple, str],
) -> DataFrame:
    """Count the rows and distinct keys that match each grid point's SQL condition.

    `grid` maps tuples of `param_names` values to conditions. Returns one row per grid point, with
    its parameters and counts of rows `tested`, matching rows (`hits`) and distinct `keys_hit`.
    """
    hit_counts = [
        F.expr(f"count_if({sql}) AS _hits{i}") for i, sql in enumerate(grid.values())
    ]
    per_key = df.groupBy(*keys).agg(F.count("*").alias("_rows"), *hit_counts)
    grid_points = [
        F.struct(
            *[F.lit(value).alias(name) for name, value in zip(param_names, values)],
            F.expr("coalesce(sum(_rows), 0) AS tested"),
            F.expr(f"coalesce(sum(_hits{i}), 0) AS hits"),
            F.expr(f"count_if(_hits{i} > 0) AS keys_hit"),
        )
        for i, values in enumerate(grid)
    ]
    return per_key.agg(F.array(*grid_points).alias("_points")).select(
        F.inline("_points")
    )
