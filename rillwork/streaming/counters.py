"""Stateful frequency counters over the micro-batches of a time-ordered stream."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rillwork.functions.numbers import floor_to
from rillwork.functions.times import MICROSECOND, Clock
from rillwork.operators.counters import IS_ARRIVAL, IS_EXPIRY, Counter, Period
from rillwork.plans.scratch import materialize
from rillwork.streaming.ordering import WatermarkedBatch
from rillwork.streaming.state import State


def update_trailing_counts(
    batch: WatermarkedBatch,
    state: State,
    counter: Counter,
    period: Period,
    granularity: timedelta | None = None,
) -> DataFrame:
    """Add each event's trailing `period_count`, including events from earlier batches.

    The state holds a balance per active key and a log of pending expiries. Each batch reads only
    the expiries that are due and upserts only the balances that change, which avoids re-sorting
    the whole period.

    If `granularity` is set, saved expiry times are rounded up to a multiple of it. This limits
    state to about one row per key and interval, but events may expire up to one interval late.
    """
    df = batch.rows
    watermark = _watermark_micros(batch, counter)
    periods = {"period_count": period}
    if watermark is None:
        return counter.trailing_counts(df, **periods)

    entries = counter.ledger(df, periods).where(f"_at <= {watermark}")
    for state_entries in _load_state_entries(df, state, counter, watermark):
        entries = entries.unionByName(state_entries, allowMissingColumns=True)
    ledger = counter.balances(entries, periods).rows
    ledger = materialize(ledger.where(f"{IS_ARRIVAL} OR _paired IS NULL"))
    counts_df = ledger.where("_paired")

    expiry = counter.expiry(df, period)
    expiries = counts_df.withColumns({"_at": F.expr(expiry), "_lane": F.lit(-1)})
    _log_expiries(
        expiries.where(f"_at > {watermark}"), state, counter, watermark, granularity
    )
    net_weight_sql = f"""CASE
        WHEN _paired THEN int({expiry} > {watermark})
        WHEN {IS_EXPIRY} THEN -_weight
        ELSE _weight END"""
    balances = ledger.groupBy(*counter.keys).agg(
        F.expr(f"sum({net_weight_sql}) AS _weight")
    )
    state.upsert("balances", balances, counter.keys, retain=F.col("_weight") > 0)
    return counts_df.select(*df.columns, "period_count")


def update_fixed_period_counts(
    batch: WatermarkedBatch,
    state: State,
    counter: Counter,
    length: timedelta,
    threshold: int,
) -> DataFrame:
    """Return the counts per key and period that this batch changes, and upsert the open ones."""
    df = batch.rows
    key_cols = [*counter.keys, "period_start"]
    previous_counts = state.read(
        "periods", matching=counter.with_period_start(df, length)
    )
    counts_df = materialize(
        counter.fixed_periods(df, length, threshold, previous_counts)
    )
    if (watermark := _watermark_micros(batch, counter)) is not None:
        is_open = F.unix_micros("period_start") > watermark - length // MICROSECOND
        state.upsert("periods", counts_df.where(is_open), key_cols, retain=is_open)
    return counts_df


def _watermark_micros(batch: WatermarkedBatch, counter: Counter) -> int | None:
    """Return the watermark in microseconds."""
    micros_per_tick = Clock.of(batch.rows, counter.time).tick // MICROSECOND
    return None if batch.watermark is None else batch.watermark * micros_per_tick


def _load_state_entries(
    df: DataFrame, state: State, counter: Counter, watermark: int
) -> list[DataFrame]:
    """Return the expiries that are due and the saved balances of all affected keys."""
    if (expiry_log := state.read("expiries")) is None:
        return []
    due_expiries = expiry_log.where(
        f"_at > {state.values['expired_until']} AND _at <= {watermark}"
    )
    affected_keys = df.select(*counter.keys).union(due_expiries.select(*counter.keys))
    # Materialize so the lookup join is not repeated by each pass that detects and splits hot keys.
    previous_balances = materialize(state.read("balances", matching=affected_keys))
    return [due_expiries, previous_balances.withColumn("_lane", F.lit(0))]


def _log_expiries(
    expiries: DataFrame,
    state: State,
    counter: Counter,
    watermark: int,
    granularity: timedelta | None,
) -> None:
    group_cols = [*counter.keys, "_at", "_lane"]
    event_id = counter.event_id
    expiries = expiries.select(*group_cols, event_id, "_weight")
    is_pending = F.col("_at") > watermark
    previous_watermark, state.values["expired_until"] = (
        state.values.get("expired_until", watermark),
        watermark,
    )
    if granularity is None:
        state.append("expiries", expiries, retain=is_pending)
        return

    # Append to the log, compacting it only when the watermark crosses an interval boundary.
    interval_micros = granularity // MICROSECOND
    expiries = expiries.withColumn(
        "_at", floor_to(f"_at + {interval_micros - 1}", interval_micros)
    )
    agg_exprs = [F.max(event_id).alias(event_id), F.sum("_weight").alias("_weight")]
    if previous_watermark // interval_micros == watermark // interval_micros:
        state.append(
            "expiries", expiries.groupBy(*group_cols).agg(*agg_exprs), retain=is_pending
        )
    else:
        expiries = expiries.unionByName(state.read("expiries").where(is_pending))
        state.replace("expiries", expiries.groupBy(*group_cols).agg(*agg_exprs))
