"""Tumbling time windows, count windows and running totals."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rillwork.functions.numbers import (
    to_long_exact,
    truncating_divide,
    widen_to_decimal,
)
from rillwork.functions.times import MICROSECOND
from rillwork.operators.transforms import tokenize
from rillwork.plans.timeline import Timeline


def format_interval(duration: timedelta) -> str:
    """Format a duration as an interval string for Spark windows, watermarks and triggers."""
    return f"{duration // MICROSECOND} microseconds"


def aggregate_tumbling_windows(
    df: DataFrame,
    time_col: str,
    duration: timedelta,
    keys: Sequence[str],
    *aggregates: Column,
) -> DataFrame:
    """Aggregate a batch or streaming DataFrame by key and epoch-aligned, start-inclusive `window`."""
    return df.groupBy(F.window(time_col, format_interval(duration)), *keys).agg(
        *aggregates
    )


def window_word_counts(
    lines_df: DataFrame, time_col: str, duration: timedelta
) -> DataFrame:
    """Count the `occurrences` of each `word` in `line_text` per tumbling `window`."""
    return aggregate_tumbling_windows(
        tokenize(lines_df),
        time_col,
        duration,
        ["word"],
        F.count("*").alias("occurrences"),
    )


def running_totals(
    df: DataFrame,
    keys: Sequence[str],
    arrival_col: str,
    value_col: str,
    initial_state_df: DataFrame | None = None,
) -> DataFrame:
    """Add each key's `running_count` and exact `running_sum`, in arrival order.

    `initial_state_df` provides the starting totals per key, using the same two column names.
    """
    increments_df = df.withColumns(
        {"running_count": F.lit(1), "running_sum": F.col(value_col)}
    )
    if initial_state_df is not None:
        increments_df = increments_df.unionByName(
            initial_state_df, allowMissingColumns=True
        )
    timeline = Timeline.of(increments_df, keys, [arrival_col]).running_sum(
        running_count="running_count", running_sum=widen_to_decimal("running_sum")
    )
    totals_df = timeline.rows.where(F.col(arrival_col).isNotNull())
    return totals_df.withColumn("running_sum", to_long_exact("running_sum"))


def count_windows(
    df: DataFrame,
    keys: Sequence[str],
    arrival_col: str,
    value_col: str,
    window_sizes: Sequence[int],
    initial_state_df: DataFrame | None = None,
) -> DataFrame:
    """Aggregate each key's records into tumbling count windows, using one sort for all sizes.

    Each window has `window_size`, `window_no`, `records`, `total`, `first_id` and `last_id`; a
    key's last window may be incomplete. `initial_state_df` holds the open windows to resume
    from earlier records, as returned by `filter_open_windows`.
    """
    if min(window_sizes) < 1 or (
        initial_state_df is not None and len(window_sizes) > 1
    ):
        raise ValueError(
            "sizes must be positive, and only windows of one size can be continued"
        )
    increments_df = df.select(
        *keys,
        arrival_col,
        F.lit(1).alias("records"),
        widen_to_decimal(F.col(value_col)).alias("total"),
    )
    first_id = F.col(arrival_col)
    if initial_state_df is not None:
        increments_df = increments_df.unionByName(
            initial_state_df, allowMissingColumns=True
        )
        first_id = F.coalesce("first_id", arrival_col)

    numbered_df = (
        Timeline.of(increments_df, keys, [arrival_col])
        .running_sum(_position="records")
        .rows
    )
    return (
        numbered_df.withColumn(
            "window_size", F.explode(F.lit(sorted(set(window_sizes))))
        )
        .withColumn("window_no", F.expr("(_position - 1) div window_size + 1"))
        .groupBy(*keys, "window_size", "window_no")
        .agg(
            F.sum("records").alias("records"),
            F.sum("total").alias("total"),
            F.min(first_id).alias("first_id"),
            F.max(arrival_col).alias("last_id"),
        )
    )


def window_means(windows_df: DataFrame) -> DataFrame:
    """Return the complete count windows with their integer `mean`, truncated toward zero."""
    mean = truncating_divide(to_long_exact("total"), "window_size")
    return windows_df.where("records = window_size").withColumn("mean", mean)


def filter_open_windows(windows_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the incomplete count windows in the initial state schema of `count_windows`."""
    return windows_df.where("records < window_size").select(
        *keys, "records", "total", "first_id"
    )
