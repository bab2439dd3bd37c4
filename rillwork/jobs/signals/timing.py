"""Event-time processing for signals: timestamps, late data detection and windowed aggregation."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession

from rillwork.functions.times import from_epoch_ms, utc_date
from rillwork.operators.lateness import with_lateness
from rillwork.plans.scratch import create_scratch_folder
from rillwork.sinks import Target, open_store
from rillwork.sinks.store import Table, Write
from rillwork.sources.streams import open_stream
from rillwork.sources.tables import Source, open_table, read_table, table_path
from rillwork.streaming.job import StreamJob
from rillwork.streaming.ordering import WatermarkedBatch, split_late
from rillwork.streaming.replay import Replay
from rillwork.streaming.state import State
from rillwork.streaming.windows import aggregate_closed_windows

WINDOW = timedelta(seconds=5)

TIMED_SIGNALS = Table(
    "timed_signals",
    "signal_id bigint, signal_name string, signal_value int, event_time timestamp, event_date date",
)
WINDOW_SUMS = Table(
    "signal_sums",
    "window_start_ms bigint, signal_name string, events bigint, value_total bigint",
)


def store_signals_by_day(
    spark: SparkSession, source: Source, output: str, quarantine: str
) -> None:
    """Write signals partitioned by UTC date, and quarantine those without a valid timestamp."""
    signals = open_table(spark, source, "signal_events").distinct()
    timestamped = signals.withColumn("event_time", from_epoch_ms("epoch_ms"))
    timestamped.where("event_time IS NULL").drop("event_time").write.parquet(quarantine)
    valid_signals = timestamped.where("event_time IS NOT NULL").withColumn(
        "event_date", utc_date("event_time")
    )
    # Range partitioning writes one file for a low-volume day and splits a large day across tasks.
    partitioned = valid_signals.select(*TIMED_SIGNALS.schema.names).repartitionByRange(
        "event_date", "signal_id"
    )
    partitioned.write.parquet(output, partitionBy="event_date")


def sum_signal_windows(
    spark: SparkSession,
    source: Source,
    output: Target,
    progress: str,
    window: timedelta = WINDOW,
) -> StreamJob:
    """Count and sum signals per name and event-time window, writing each window as it closes.

    Signals arrive in `signal_id` order with ascending timestamps; late signals are dropped.
    """

    def process_batch(batch: DataFrame, state: State) -> list[Write]:
        on_time, _ = split_late(batch, state, "signal_id", "epoch_ms")
        named_signals = WatermarkedBatch(
            on_time.rows.where("signal_name IS NOT NULL"), on_time.watermark
        )
        sum_exprs = {"events": "1", "value_total": "signal_value"}
        sums = aggregate_closed_windows(
            named_signals, state, "epoch_ms", window, ["signal_name"], **sum_exprs
        )
        return [
            WINDOW_SUMS.append(
                sums.withColumnRenamed("window_start", "window_start_ms")
            )
        ]

    signals = open_stream(spark, source, "signal_events").where("epoch_ms IS NOT NULL")
    return StreamJob(
        signals.drop("source_id"), process_batch, open_store(spark, output), progress
    )


def signal_event_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return signals with a valid timestamp, read back from the date-partitioned output."""
    scratch_dir = create_scratch_folder(spark, "signals")
    output = f"{scratch_dir}/{TIMED_SIGNALS.name}"
    store_signals_by_day(
        spark, table_path(data_dir, "signal_events"), output, f"{scratch_dir}/untimed"
    )
    return spark.read.schema(TIMED_SIGNALS.schema).parquet(output)


def signal_window_sums_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return 5-second window sums of on-time signals per name, across a stream restart."""
    replay = Replay(read_table(spark, data_dir, "signal_events"), order_by="signal_id")
    return replay.run(sum_signal_windows(spark, *replay.locations)).read(WINDOW_SUMS)


def late_signals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the signals that a zero-delay watermark would drop, with their lateness."""
    signals = read_table(spark, data_dir, "signal_events").where("epoch_ms IS NOT NULL")
    late = with_lateness(signals, "signal_id", "epoch_ms").where("late_by > 0")
    return late.selectExpr(
        "signal_id",
        "source_id",
        "epoch_ms",
        "high_mark AS high_mark_ms",
        "late_by AS late_by_ms",
    )
