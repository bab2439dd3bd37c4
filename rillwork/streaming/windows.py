"""Stateful time windows, count windows and running totals across micro-batches."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rillwork.functions.expressions import Expression, as_column
from rillwork.functions.numbers import floor_to
from rillwork.functions.times import Clock
from rillwork.operators.windows import count_windows, running_totals, window_means
from rillwork.plans.scratch import materialize
from rillwork.plans.timeline import Timeline
from rillwork.streaming.ordering import WatermarkedBatch
from rillwork.streaming.state import State

_COUNT_WINDOWS = "count_windows"


def aggregate_closed_windows(
    batch: WatermarkedBatch,
    state: State,
    time_col: str,
    length: timedelta,
    keys: Sequence[str],
    **exprs: Expression,
) -> DataFrame:
    """Sum the named expressions per key and tumbling window, emitting each window once, on close.

    `window_start` is in ticks of the time column. Late rows must already be filtered out.
    """
    clock = Clock.of(batch.rows, time_col)
    window_ticks = length // clock.tick
    entries = batch.rows.select(
        floor_to(clock.ticks(), window_ticks).alias("window_start"),
        *keys,
        *[as_column(expr).alias(name) for name, expr in exprs.items()],
    )
    if (previous_sums := state.read("time_windows")) is not None:
        entries = entries.unionByName(previous_sums)
    sums = entries.groupBy("window_start", *keys).agg(
        *[F.sum(name).alias(name) for name in exprs]
    )
    if state.input_ended or batch.watermark is None:
        return sums
    sums = materialize(sums)
    is_closed = F.col("window_start") <= batch.watermark - window_ticks
    state.replace("time_windows", sums.where(~is_closed))
    state.hold_output()
    return sums.where(is_closed)


def unclosed_counts(spark: SparkSession, checkpoint: str, name: str) -> DataFrame:
    """Read the groups that a streaming count still holds in Spark's state store."""
    state_df = spark.read.format("statestore").load(checkpoint)
    return state_df.select("key.*", F.col("value.count").alias(name))


def update_sums(
    df: DataFrame, state: State, keys: Sequence[str], **exprs: Expression
) -> DataFrame:
    """Add the named expressions to the saved per-key sums, and return only the updated sums."""
    entries = df.select(
        *keys, *[as_column(expr).alias(name) for name, expr in exprs.items()]
    )
    if (previous_sums := state.read("sums", matching=entries)) is not None:
        entries = entries.unionByName(previous_sums)
    sums = materialize(
        entries.groupBy(*keys).agg(*[F.sum(name).alias(name) for name in exprs])
    )
    state.upsert("sums", sums, keys)
    return sums


def assign_sequence_numbers(
    df: DataFrame, state: State, keys: Sequence[str], order_cols: Sequence[str]
) -> DataFrame:
    """Add `seq_no`, a 1-based row number per key, counted from the start of the stream."""
    entries = df.withColumn("seq_no", F.lit(1))
    if (previous_numbers := state.read("numbers", matching=df)) is not None:
        entries = entries.unionByName(previous_numbers, allowMissingColumns=True)
    numbered_df = materialize(
        Timeline.of(entries, keys, order_cols).running_sum(seq_no="seq_no").rows
    )
    state.upsert(
        "numbers", numbered_df.groupBy(*keys).agg(F.max("seq_no").alias("seq_no")), keys
    )
    return numbered_df.where(F.col(order_cols[0]).isNotNull())


def update_running_totals(
    df: DataFrame, state: State, keys: Sequence[str], arrival_col: str, value_col: str
) -> DataFrame:
    """Add `running_count` and `running_sum` per key, accumulated from the start of the stream."""
    previous_totals = state.read("totals", matching=df)
    totals = materialize(
        running_totals(df, keys, arrival_col, value_col, previous_totals)
    )
    latest_totals = totals.groupBy(*keys).agg(
        F.max("running_count").alias("running_count"),
        F.max_by("running_sum", "running_count").alias("running_sum"),
    )
    state.upsert("totals", latest_totals, keys)
    return totals


def update_count_windows(
    df: DataFrame,
    state: State,
    keys: Sequence[str],
    arrival_col: str,
    value_col: str,
    window_size: int,
) -> DataFrame:
    """Return the count windows this batch completes, with their means, and save the open ones."""
    previous_windows = state.read(_COUNT_WINDOWS, matching=df)
    if previous_windows is not None:
        previous_windows = previous_windows.where("records IS NOT NULL")
    windows = materialize(
        count_windows(df, keys, arrival_col, value_col, [window_size], previous_windows)
    )
    # A key with no open window gets a row of nulls, a tombstone that clears its previous state.
    open_window_expr = F.expr(
        "max(if(records < window_size, struct(records, total, first_id), NULL))"
    )
    open_windows = (
        windows.groupBy(*keys)
        .agg(open_window_expr.alias("_open"))
        .select(*keys, "_open.*")
    )
    save_count_windows(state, open_windows, keys)
    return window_means(windows)


def save_count_windows(state: State, windows: DataFrame, keys: Sequence[str]) -> None:
    """Upsert open count windows into the state for `update_count_windows` to resume."""
    state.upsert(_COUNT_WINDOWS, windows, keys, retain=F.col("records").isNotNull())
