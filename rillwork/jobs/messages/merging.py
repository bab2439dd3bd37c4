"""Merge a topic's partitions into a single stream ordered by event time (`sent_at`)."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rillwork.jobs.messages.parsing import (
    ALLOWED_DELAY,
    IS_INVALID,
    POSITION_COLUMNS,
    QUARANTINE,
    SEND_ORDER,
    parse_valid_messages,
    parse_messages,
)
from rillwork.sinks import Target, open_store
from rillwork.sinks.store import Table, Write
from rillwork.sources.streams import open_topic
from rillwork.sources.tables import Source, read_table
from rillwork.streaming.job import StreamJob
from rillwork.streaming.ordering import (
    WatermarkedBatch,
    buffer_until_watermark,
    split_late_by_partition,
)
from rillwork.streaming.replay import Replay
from rillwork.streaming.state import State
from rillwork.streaming.windows import assign_sequence_numbers

_MESSAGE_SCHEMA = (
    "partition_no bigint, msg_offset bigint, sent_at timestamp, name string, value int"
)
ORDERED = Table("ordered_messages", f"{_MESSAGE_SCHEMA}, seq_no bigint")
LATE = Table("late_messages", _MESSAGE_SCHEMA)


def merge_partitions(
    spark: SparkSession,
    source: Source,
    output: Target,
    progress: str,
    partitions: Sequence[int],
    allowed_delay: timedelta = ALLOWED_DELAY,
) -> StreamJob:
    """Assign per-name sequence numbers in event-time order, regardless of partition lag.

    A message is buffered until none of the `partitions` can deliver an earlier one, so an idle
    partition stalls the watermark. A message is late if it was sent more than `allowed_delay`
    before an earlier offset in the same partition. Late and invalid messages go to separate tables.
    """

    def process_batch(messages: DataFrame, state: State) -> list[Write]:
        on_time, late = split_late_by_partition(
            messages, state, POSITION_COLUMNS, partitions, "sent_at", allowed_delay
        )
        valid_batch = WatermarkedBatch(
            parse_valid_messages(on_time.rows), on_time.watermark
        )
        ready = buffer_until_watermark(valid_batch, state, "sent_at").rows
        return [
            ORDERED.append(assign_sequence_numbers(ready, state, ["name"], SEND_ORDER)),
            LATE.append(parse_valid_messages(late)),
            QUARANTINE.append(
                parse_messages(on_time.rows.union(late)).where(IS_INVALID)
            ),
        ]

    topic = open_topic(spark, source).select(*SEND_ORDER, "payload")
    return StreamJob(topic, process_batch, open_store(spark, output), progress)


def message_partition_merge_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each message ordered, late or bad, restarting the merge while some are buffered."""
    messages = read_table(spark, data_dir, "topic_messages")
    partitions = [
        partition
        for [partition] in messages.select("partition_no").distinct().collect()
    ]
    replay = Replay(messages, order_by="msg_offset")
    store = replay.run(merge_partitions(spark, *replay.locations, partitions))
    result = store.read(ORDERED).withColumn("outcome", F.lit("ordered"))
    for table, outcome in (LATE, "late"), (QUARANTINE, "bad"):
        side_output = store.read(table).withColumn("outcome", F.lit(outcome))
        result = result.unionByName(side_output, allowMissingColumns=True)
    return result.select(*POSITION_COLUMNS, "outcome", "name", "value", "seq_no")
