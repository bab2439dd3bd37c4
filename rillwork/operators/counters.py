"""Frequency counters: per-key event counts over sliding and tumbling windows.

A trailing count is the number of arrivals so far minus the number that have expired. This takes
one sort and linear work, whereas a self-join or a sliding frame is quadratic in the number of
events per window.

When a task holds all rows for a key, it counts expired events with a range frame. Hot-key slices
and streaming micro-batches cannot read each other's rows, so each event also gets an expiry entry
at the time it leaves the window, and the count is the running sum over this ledger of entries.
The ledger is also used when the period varies by key, since each length would need its own frame.
In batch mode, expiries for such keys (unless hot) are generated after shuffling only the arrivals.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rillwork.functions.expressions import quoted
from rillwork.functions.numbers import floor_to
from rillwork.functions.times import MICROSECOND, Clock
from rillwork.plans.slicing import IS_HOT
from rillwork.plans.timeline import Timeline

# A fixed duration, or a SQL expression for a per-key duration in microseconds.
Period = timedelta | str

# Ledger entries are ordered by `_at` (microseconds), then by `_lane`: expiries (-1 for the first
# period, -2 for the second and so on), arrivals (0), and read-only as-of queries (1).
# An entry is `_paired` if its event's arrival and expiries are all in the same ledger.
IS_ARRIVAL = "_lane = 0"
IS_EXPIRY = "_lane < 0"


@dataclass(frozen=True)
class Counter:
    """Counts events partitioned by `keys` and ordered by `time`, then `event_id`.

    Every event needs a time of a type that `Clock` supports. Duplicate events are counted once.
    """

    keys: Sequence[str]
    time: str
    event_id: str

    def trailing_counts(self, events: DataFrame, **periods: Period) -> DataFrame:
        """Add a count per named period over (time - period, time], up to the current event."""
        timeline = self.balances(self.ledger(events, periods), periods, all_paired=True)
        return timeline.rows.where(IS_ARRIVAL).select(*events.columns, *periods)

    def alerts(self, events: DataFrame, period: Period, threshold: int) -> DataFrame:
        """Return the events whose trailing `period_count` is at least the threshold."""
        counts_df = self.trailing_counts(events, period_count=period)
        return counts_df.where(F.col("period_count") >= threshold)

    def counts_as_of(
        self,
        events: DataFrame,
        queries: DataFrame,
        time: str,
        row_id: str,
        **periods: Period,
    ) -> DataFrame:
        """Add to each row of `queries` its key's trailing counts as of that row's `time`."""
        query_entries = queries.select(
            *self.keys,
            F.expr(Clock.of(queries, time).microseconds).alias("_at"),
            F.lit(1).alias("_lane"),
            F.col(row_id).alias(self.event_id),
            F.struct("*").alias("_enquiry"),
        )
        entries = self.ledger(events, periods).unionByName(
            query_entries, allowMissingColumns=True
        )
        counts_df = self.balances(entries, periods).rows.where("_lane = 1")
        return counts_df.select("_enquiry.*", *periods)

    def episodes(self, events: DataFrame, period: Period, threshold: int) -> DataFrame:
        """Aggregate each run of consecutive alerts for a key into one row.

        The row has `first_id`, `started_at`, `ended_at`, `alerts` and `peak_count`.
        """
        periods = {"_count": period}
        timeline = self.balances(self.ledger(events, periods), periods).where(
            IS_ARRIVAL
        )
        # Gaps and islands: alerts in a run share the same running count of non-alerting events.
        timeline = timeline.running_sum(_quiet_events=f"int(_count < {threshold:d})")
        alerts = timeline.rows.where(f"_count >= {threshold:d}")
        runs = alerts.groupBy(*self.keys, "_quiet_events").agg(
            F.min_by(self.event_id, F.struct(self.time, self.event_id)).alias(
                "first_id"
            ),
            F.min(self.time).alias("started_at"),
            F.max(self.time).alias("ended_at"),
            F.count("*").alias("alerts"),
            F.max("_count").alias("peak_count"),
        )
        return runs.drop("_quiet_events")

    def fixed_counts(
        self, events: DataFrame, length: timedelta, state: DataFrame | None = None
    ) -> DataFrame:
        """Add a running `period_count` that resets at every epoch-aligned `period_start`.

        `state` has one row with the prior count for each window that these events continue.
        """
        entries = self.with_period_start(events, length).withColumn(
            "period_count", F.lit(1)
        )
        if state is not None:
            entries = entries.unionByName(state, allowMissingColumns=True)
        timeline = Timeline.of(
            entries, [*self.keys, "period_start"], [self.time, self.event_id]
        )
        return timeline.running_sum(period_count="period_count").rows

    def fixed_periods(
        self,
        events: DataFrame,
        length: timedelta,
        threshold: int,
        state: DataFrame | None = None,
    ) -> DataFrame:
        """Return the final `period_count` for each key and tumbling window.

        `trigger_id` and `triggered_at` identify the event that reached the threshold, if any.
        `state` holds earlier results of this method to resume counting from.
        """

        def agg_trigger(name: str, source: str) -> Column:
            value = F.when(F.col("period_count") == threshold, F.col(source))
            return F.max(value if state is None else F.coalesce(value, name)).alias(
                name
            )

        return (
            self.fixed_counts(events, length, state)
            .groupBy(*self.keys, "period_start")
            .agg(
                agg_trigger("trigger_id", self.event_id),
                agg_trigger("triggered_at", self.time),
                F.max("period_count").alias("period_count"),
            )
        )

    def with_period_start(self, events: DataFrame, length: timedelta) -> DataFrame:
        """Add `period_start`, the start timestamp of each event's epoch-aligned tumbling window."""
        start = floor_to(
            Clock.of(events, self.time).microseconds, length // MICROSECOND
        )
        return events.withColumn("period_start", F.timestamp_micros(start))

    def expiry(self, events: DataFrame, period: Period) -> str:
        """Return SQL for the time, in microseconds, at which an event leaves the window."""
        return f"{Clock.of(events, self.time).microseconds} + {_period_sql(period)}"

    def ledger(self, events: DataFrame, periods: Mapping[str, Period]) -> DataFrame:
        """Explode each event into an arrival entry and one expiry entry per period."""
        cases = " ".join(
            f"WHEN -{index} THEN {self.expiry(events, period)}"
            for index, period in enumerate(periods.values(), start=1)
        )
        time_sql = (
            f"CASE _lane {cases} ELSE {Clock.of(events, self.time).microseconds} END"
        )
        entries = events.selectExpr(
            "*", f"explode(sequence(0, -{len(periods)})) AS _lane"
        )
        return entries.selectExpr(
            "*", f"{time_sql} AS _at", "1 AS _weight", "true AS _paired"
        )

    def balances(
        self,
        entries: DataFrame,
        periods: Mapping[str, Period],
        all_paired: bool = False,
    ) -> Timeline:
        """Add each period's running count over the ledger, in a column named after the period.

        Set `all_paired` only if `entries` is exactly the output of `ledger`.
        """
        timeline = Timeline.of(entries, self.keys, ["_at", "_lane", self.event_id])
        deltas = {
            name: f"CASE _lane WHEN 0 THEN _weight WHEN -{index} THEN -_weight END"
            for index, name in enumerate(periods, start=1)
        }
        if any(isinstance(period, str) for period in periods.values()):
            if all_paired:
                timeline = timeline.where(f"{IS_HOT} OR {IS_ARRIVAL}")
                timeline = timeline.adding_after_shuffle(
                    lambda df: _with_expiries(df, periods)
                )
            return timeline.running_sum(**deltas)

        def expired_count_sql(period: timedelta) -> str:
            frame = f"RANGE BETWEEN UNBOUNDED PRECEDING AND {period // MICROSECOND} PRECEDING"
            window = f"{timeline.partitioning} ORDER BY _at {frame}"
            return (
                f"if({IS_HOT}, 0, count_if({IS_ARRIVAL} AND _paired) OVER ({window}))"
            )

        counts = {
            name: f"{quoted(name)} - {expired_count_sql(periods[name])}"
            for name in periods
        }
        timeline = timeline.where(f"{IS_HOT} OR NOT ({IS_EXPIRY} AND _paired IS TRUE)")
        return timeline.running_sum(**deltas).with_columns(**counts)


def _with_expiries(entries: DataFrame, periods: Mapping[str, Period]) -> DataFrame:
    """Add expiry entries for each arrival, except for hot keys, which already have them."""
    lengths = ", ".join(map(_period_sql, periods.values()))
    delays = f"if({IS_HOT}, array(0L), array(0L, {lengths}))"
    exploded = entries.selectExpr("*", f"posexplode({delays}) AS (_number, _delay)")
    updates = {
        "_lane": F.expr(f"if({IS_HOT}, _lane, -_number)"),
        "_at": F.expr("_at + _delay"),
    }
    return exploded.withColumns(updates).drop("_number", "_delay")


def _period_sql(period: Period) -> str:
    return period if isinstance(period, str) else f"{period // MICROSECOND}L"
