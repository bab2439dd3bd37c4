"""Keyed rollup tables maintained incrementally from a topic.

Hot keys are pre-aggregated, and only the keys that a batch changes are upserted.
"""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession

from rillwork.functions.times import period_start
from rillwork.jobs.messages.parsing import POSITION_COLUMNS, parse_valid_messages
from rillwork.operators.transforms import last_per_key
from rillwork.sinks import Target, open_store
from rillwork.sinks.store import Store, Table, Write
from rillwork.sources.streams import open_topic
from rillwork.sources.tables import Source, read_table
from rillwork.streaming.job import StreamJob
from rillwork.streaming.offsets import deduplicate_by_offset
from rillwork.streaming.replay import Replay
from rillwork.streaming.state import State
from rillwork.streaming.windows import update_sums

WINDOW = timedelta(seconds=5)

TOTALS = Table(
    "name_totals", "name string, messages bigint, value_total bigint", key=["name"]
)
LATEST = Table(
    "latest_values",
    "name string, value int, sent_at timestamp, partition_no bigint, msg_offset bigint",
    key=["name"],
)
WINDOW_SUMS = Table(
    "window_sums",
    "window_start timestamp, name string, messages bigint, value_total bigint",
    key=["window_start", "name"],
)


def maintain_totals(
    spark: SparkSession, source: Source, output: Target, progress: str
) -> StreamJob:
    """Maintain a running message count and value sum per name, ignoring redeliveries."""
    messages = parse_valid_messages(open_topic(spark, source, in_any_order=True))
    return _build_sum_job(messages, TOTALS, open_store(spark, output), progress)


def maintain_latest(
    spark: SparkSession, source: Source, output: Target, progress: str
) -> StreamJob:
    """Upsert the latest message per name by `sent_at`, ignoring stale and duplicate messages."""
    messages = parse_valid_messages(open_topic(spark, source, in_any_order=True))
    return StreamJob(
        last_per_key(messages, ["name"], ["sent_at", *POSITION_COLUMNS]),
        lambda updates, _: [LATEST.upsert(updates)],
        open_store(spark, output),
        progress,
        output_mode="update",
        stateful_source=True,
    )


def maintain_window_sums(
    spark: SparkSession,
    source: Source,
    output: Target,
    progress: str,
    window: timedelta = WINDOW,
) -> StreamJob:
    """Maintain counts and sums per name and tumbling `sent_at` window, including late messages."""
    messages = parse_valid_messages(open_topic(spark, source, in_any_order=True))
    windowed = messages.withColumn("window_start", period_start("sent_at", window))
    return _build_sum_job(windowed, WINDOW_SUMS, open_store(spark, output), progress)


def message_latest_upsert_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay messages in arbitrary order and return the latest value per name."""
    replay = Replay(read_table(spark, data_dir, "topic_messages"))
    return replay.run(maintain_latest(spark, *replay.locations)).read(LATEST)


def message_window_sums_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay messages in offset order and return the 5-second window sums per name."""
    replay = Replay(
        read_table(spark, data_dir, "topic_messages"), order_by="msg_offset"
    )
    return replay.run(maintain_window_sums(spark, *replay.locations)).read(WINDOW_SUMS)


def _build_sum_job(
    messages: DataFrame, table: Table, store: Store, progress: str
) -> StreamJob:
    def process_batch(batch: DataFrame, state: State) -> list[Write]:
        deduplicated = deduplicate_by_offset(batch, state, POSITION_COLUMNS)
        updates = update_sums(
            deduplicated, state, table.key, messages="1", value_total="value"
        )
        return [table.upsert(updates)]

    return StreamJob(
        messages.select(*POSITION_COLUMNS, *table.key, "value"),
        process_batch,
        store,
        progress,
    )
