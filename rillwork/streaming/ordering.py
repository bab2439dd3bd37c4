"""Ordering and watermarks across micro-batches: redeliveries, late records and reordering."""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rillwork.functions.expressions import quoted
from rillwork.functions.times import END_OF_TIME, Clock
from rillwork.operators.lateness import with_lateness
from rillwork.plans.joins import lookup_join
from rillwork.plans.scratch import materialize
from rillwork.sources.bounded import from_records
from rillwork.streaming.state import State


@dataclass(frozen=True)
class WatermarkedBatch:
    """New rows and the `watermark`, in clock ticks, below which no further rows are expected."""

    rows: DataFrame
    watermark: int | None


def admit_ordered_rows(
    df: DataFrame, state: State, order_cols: Sequence[str]
) -> WatermarkedBatch:
    """Accept new rows from a stream ordered by `order_cols`, and quarantine the rest.

    A row at or before the saved position is either a redelivery or out of order. The watermark
    is the value of the first ordering column at the latest position.
    """
    batch, rejected_df = split_at_position(df, state, order_cols)
    state.set_aside(rejected_df)
    return batch


def split_at_position(
    df: DataFrame, state: State, order_cols: Sequence[str], time_col: str | None = None
) -> tuple[WatermarkedBatch, DataFrame | None]:
    """Split rows into those after the saved position and the rest (None if there are none).

    The watermark is the maximum accepted value of `time_col`, by default the first ordering column.
    """
    if state.input_ended:
        return WatermarkedBatch(df, END_OF_TIME), None
    position = F.array(*[Clock.of(df, name).ticks() for name in order_cols])
    saved_position = state.values.get("position")
    is_new = (
        F.lit(True)
        if saved_position is None
        else position > F.lit(saved_position).cast("array<bigint>")
    )
    ticks = Clock.of(df, time_col or order_cols[0]).ticks()
    max_position, max_time, rejected_count = df.agg(
        F.max(F.when(is_new, position)),
        F.max(F.when(is_new, ticks)),
        F.count_if(~is_new),
    ).first()
    if max_position is not None:
        state.values["position"] = max_position
    batch = WatermarkedBatch(
        df.where(is_new), _advance_high_water_mark(state, "highest_time", max_time)
    )
    return batch, df.where(~is_new) if rejected_count else None


def admit_within_delay(
    df: DataFrame, state: State, time_col: str, delay: timedelta
) -> WatermarkedBatch:
    """Accept rows that lag earlier batches by at most `delay`, and quarantine the rest."""
    if state.input_ended:
        return WatermarkedBatch(df, END_OF_TIME)
    clock = Clock.of(df, time_col)
    previous_watermark = state.values.get("watermark")
    is_on_time = (
        F.lit(True)
        if previous_watermark is None
        else clock.ticks() >= previous_watermark
    )
    watermark, late_count = df.agg(
        F.max(clock.ticks()) - clock.span(delay), F.count_if(~is_on_time)
    ).first()
    state.set_aside(df.where(~is_on_time) if late_count else None)
    return WatermarkedBatch(
        df.where(is_on_time), _advance_high_water_mark(state, "watermark", watermark)
    )


def split_late(
    df: DataFrame,
    state: State,
    arrival_col: str,
    time_col: str,
    delay: timedelta = timedelta(0),
) -> tuple[WatermarkedBatch, DataFrame]:
    """Split a stream ordered by `arrival_col` into on-time and late records.

    A record is late if its event time lags any earlier arrival by more than `delay`, so the split
    is independent of batch boundaries. Event times must be non-null, and duplicates count once.
    """
    if state.input_ended:
        return WatermarkedBatch(df, END_OF_TIME), df
    previous_max_time = state.values.get("highest_time")
    batch, rejected_df = split_at_position(df, state, [arrival_col], time_col)
    state.set_aside(rejected_df)
    lateness_df = with_lateness(
        batch.rows, arrival_col, time_col, opening_mark=previous_max_time
    )
    return _split_by_lateness(
        lateness_df.select(*df.columns, "late_by"), time_col, batch.watermark, delay
    )


def split_late_by_partition(
    df: DataFrame,
    state: State,
    position_cols: Sequence[str],
    partitions: Sequence[int],
    time_col: str,
    delay: timedelta,
) -> tuple[WatermarkedBatch, DataFrame]:
    """Split on-time and late records within each of `partitions`, which may lag one another.

    `position_cols` names the partition and offset columns. The watermark follows the slowest
    partition. Rows from unlisted partitions, or at or before the saved offset, are quarantined.
    """
    if state.input_ended:
        return WatermarkedBatch(df, END_OF_TIME), df
    partition_col, offset_col = position_cols
    saved_progress = {
        partition_id: marks
        for partition_id, *marks in state.values.get("partitions", [])
    }
    progress = {
        partition_id: saved_progress.get(partition_id, (None, None))
        for partition_id in partitions
    }
    schema = f"{quoted(partition_col)} bigint, _reached bigint, _highest bigint, _known boolean"
    progress_rows = [
        (partition_id, *marks, True) for partition_id, marks in progress.items()
    ]
    joined_df = lookup_join(
        df,
        from_records(df.sparkSession, progress_rows, schema),
        [partition_col],
        "left",
    )
    is_new = F.coalesce(F.col(offset_col) > F.col("_reached"), "_known", F.lit(False))

    latest_time = F.greatest(Clock.of(df, time_col).ticks(), "_highest")
    updates_df = joined_df.groupBy(F.when(is_new, F.col(partition_col))).agg(
        F.max(offset_col), F.max(latest_time)
    )
    progress |= {partition_id: marks for partition_id, *marks in updates_df.collect()}
    state.set_aside(joined_df.where(~is_new) if progress.pop(None, None) else None)
    state.values["partitions"] = [
        (partition_id, *marks) for partition_id, marks in progress.items()
    ]

    max_times = [max_time for _, max_time in progress.values()]
    slowest_time = None if None in max_times else min(max_times, default=None)
    lateness_df = with_lateness(
        joined_df.where(is_new),
        offset_col,
        time_col,
        [partition_col],
        F.col("_highest"),
    )
    return _split_by_lateness(
        lateness_df.select(*df.columns, "late_by"), time_col, slowest_time, delay
    )


def buffer_until_watermark(
    batch: WatermarkedBatch, state: State, time_col: str
) -> WatermarkedBatch:
    """Buffer records until the watermark passes them, so that batches are in event-time order."""
    buffered_df = state.read("held_back")
    df = batch.rows if buffered_df is None else batch.rows.unionByName(buffered_df)
    if state.input_ended:
        return WatermarkedBatch(df, batch.watermark)
    is_ready = F.coalesce(
        Clock.of(df, time_col).ticks() < F.lit(batch.watermark), F.lit(False)
    )
    state.replace("held_back", df.where(~is_ready))
    state.hold_output()
    return WatermarkedBatch(df.where(is_ready), batch.watermark)


def _split_by_lateness(
    lateness_df: DataFrame, time_col: str, max_time: int | None, delay: timedelta
) -> tuple[WatermarkedBatch, DataFrame]:
    lateness_df, delay_ticks = (
        materialize(lateness_df),
        delay // Clock.of(lateness_df, time_col).tick,
    )
    on_time_df = lateness_df.where(f"late_by <= {delay_ticks}").drop("late_by")
    late_df = lateness_df.where(f"late_by > {delay_ticks}").drop("late_by")
    return (
        WatermarkedBatch(
            on_time_df, None if max_time is None else max_time - delay_ticks
        ),
        late_df,
    )


def _advance_high_water_mark(
    state: State, name: str, candidate: int | None
) -> int | None:
    if candidate is not None:
        state.values[name] = max(candidate, state.values.get(name, candidate))
    return state.values.get(name)
