"""Ingest a topic into a table with at-least-once, exactly-once or fail-fast semantics."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rillwork.jobs.messages.parsing import (
    IS_INVALID,
    IS_VALID,
    POSITION_COLUMNS,
    QUARANTINE,
    parse_messages,
)
from rillwork.plans.joins import lookup_join
from rillwork.plans.scratch import (
    materialize,
    materialize_as_table,
    create_scratch_folder,
)
from rillwork.sinks import Target, open_store
from rillwork.sinks.store import Table, Write
from rillwork.sources.streams import open_topic
from rillwork.sources.tables import Source, open_table, read_table, table_path
from rillwork.streaming.job import StreamJob
from rillwork.streaming.offsets import deduplicate_by_offset
from rillwork.streaming.replay import Replay
from rillwork.streaming.state import State

VALUES = Table("message_values", "name string, value int")
MESSAGES = Table(
    "messages", "partition_no bigint, msg_offset bigint, name string, value int"
)
RESUME_POSITIONS = Table(
    "resume_positions",
    "partition_no bigint, stop_offset bigint, resume_offset bigint, messages bigint",
)

APPEND_RETRIES = 3


def ingest_messages(
    spark: SparkSession,
    source: Source,
    output: Target,
    progress: str,
    table: str = VALUES.name,
    strict: bool = False,
) -> StreamJob:
    """Append valid messages to `table` at least once, and quarantine invalid ones.

    This is the cheapest ingest mode because it is stateless. A crash may duplicate rows but never
    loses any. With `strict`, an invalid message fails the job before any of its batch is written.
    """

    def process_batch(messages: DataFrame, _: State) -> list[Write]:
        parsed = materialize(_parse_for_ingest(messages))
        if strict and (invalid := parsed.where(IS_INVALID).first()):
            raise ValueError(
                f"{invalid.verdict} in partition {invalid.partition_no} at {invalid.msg_offset}"
            )
        return _build_target_and_quarantine_writes(parsed, VALUES.named(table))

    topic = open_topic(spark, source, in_any_order=True)
    store = open_store(spark, output, APPEND_RETRIES)
    return StreamJob(topic, process_batch, store, progress, exactly_once=False)


def ingest_messages_exactly_once(
    spark: SparkSession,
    source: Source,
    output: Target,
    progress: str,
    table: str = MESSAGES.name,
) -> StreamJob:
    """Write valid messages to `table` and quarantine invalid ones, each exactly once.

    Redeliveries can arrive at any time, so the job keeps one bit of state for every offset seen.
    """

    def process_batch(messages: DataFrame, state: State) -> list[Write]:
        deduplicated = deduplicate_by_offset(
            _parse_for_ingest(messages), state, POSITION_COLUMNS
        )
        return _build_target_and_quarantine_writes(deduplicated, MESSAGES.named(table))

    topic = open_topic(spark, source, in_any_order=True)
    return StreamJob(topic, process_batch, open_store(spark, output), progress)


def ingest_until_bad_message(
    spark: SparkSession, source: Source, output: Target
) -> DataFrame:
    """Ingest each partition's messages before its first invalid one, and save the resume offset.

    Returns each partition's stop offset, stored count and value total, and pending count.
    """
    store = open_store(spark, output)
    parsed = parse_messages(open_table(spark, source, "topic_messages"))
    messages = parsed.select(*POSITION_COLUMNS, "name", "value").distinct()
    stop_offset = F.min(F.when(F.expr(IS_INVALID), F.col("msg_offset")))
    positions = materialize_as_table(
        messages.groupBy("partition_no").agg(
            stop_offset.alias("stop_offset"),
            F.coalesce(stop_offset, F.try_add(F.max("msg_offset"), F.lit(1))).alias(
                "resume_offset"
            ),
            F.count("*").alias("messages"),
        )
    )
    deliveries = lookup_join(
        parsed.select(*MESSAGES.schema.names), positions, ["partition_no"]
    )
    before_stop = deliveries.where(
        "stop_offset IS NULL OR msg_offset < stop_offset"
    ).distinct()
    store.commit([MESSAGES.replace(before_stop), RESUME_POSITIONS.replace(positions)])

    by_partition = store.read(MESSAGES).groupBy("partition_no")
    totals = by_partition.agg(
        F.count("*").alias("stored"), F.sum("value").alias("value_total")
    )
    report = store.read(RESUME_POSITIONS).join(totals, "partition_no", "left")
    return report.fillna(0, ["stored", "value_total"]).selectExpr(
        "partition_no",
        "stop_offset",
        "stored",
        "value_total",
        "messages - stored AS waiting",
    )


def message_ingest_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run an at-least-once ingest with a restart, and return the `(name, value)` table."""
    replay = Replay(read_table(spark, data_dir, "topic_messages"))
    return replay.run(ingest_messages(spark, *replay.locations)).read(VALUES)


def message_ingest_fail_fast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a fail-fast ingest, and return each partition's stop offset and totals."""
    source = table_path(data_dir, "topic_messages")
    return ingest_until_bad_message(
        spark, source, create_scratch_folder(spark, "strict-ingest")
    )


def _parse_for_ingest(messages: DataFrame) -> DataFrame:
    """Parse messages, retaining the raw payload only for those that will be quarantined."""
    payload = f"if({IS_INVALID}, payload, NULL) AS payload"
    return parse_messages(messages).selectExpr(
        *POSITION_COLUMNS, "name", "value", "verdict", payload
    )


def _build_target_and_quarantine_writes(
    parsed: DataFrame, target: Table
) -> list[Write]:
    return [
        target.append(parsed.where(IS_VALID)),
        QUARANTINE.append(parsed.where(IS_INVALID)),
    ]
