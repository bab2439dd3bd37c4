"""Delivery reconciliation and offset gap detection for consumed messages."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rillwork.functions.times import HOUR, period_start
from rillwork.jobs.messages.parsing import (
    IS_INVALID,
    IS_VALID,
    POSITION_COLUMNS,
    parse_messages,
)
from rillwork.plans.scratch import materialize_as_table
from rillwork.plans.timeline import Timeline
from rillwork.sources.tables import read_table


def message_delivery_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return delivery, valid and invalid counts and the value total per partition and UTC hour.

    `surplus` is the number of duplicate rows that an at-least-once sink would contain.
    """
    parsed = parse_messages(read_table(spark, data_dir, "topic_messages"))
    hour = period_start("sent_at", HOUR).alias("hour_start")
    messages = parsed.groupBy(*POSITION_COLUMNS, hour, "value").agg(
        F.count("*").alias("copies")
    )
    return messages.groupBy("partition_no", "hour_start").agg(
        F.sum("copies").alias("deliveries"),
        F.count_if(F.expr(IS_VALID)).alias("good"),
        F.count_if(F.expr(IS_INVALID)).alias("bad"),
        F.sum(F.expr(f"if({IS_VALID}, copies - 1, 0)")).alias("surplus"),
        F.sum(F.coalesce("value", F.lit(0))).alias("value_total"),
    )


def message_offset_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the missing offset ranges between each partition's minimum and maximum offset."""
    bounds = _find_offset_run_boundaries(read_table(spark, data_dir, "topic_messages"))
    timeline = Timeline.of(bounds, ["partition_no"], ["msg_offset"]).following(
        next_offset="msg_offset"
    )
    return timeline.rows.where("ends_run AND next_offset - 1 > msg_offset").selectExpr(
        "partition_no",
        "msg_offset + 1 AS first_missing",
        "next_offset - 1 AS last_missing",
        "next_offset - 1 - msg_offset AS missing",
    )


def _find_offset_run_boundaries(messages: DataFrame) -> DataFrame:
    """Find candidate boundaries of contiguous offset ranges, so only those need sorting.

    Offsets are packed into 64-bit masks before the shuffle, which also deduplicates redeliveries.
    """
    masks = messages.groupBy("partition_no", F.expr("msg_offset & -64 AS base")).agg(
        F.expr("bit_or(shiftleft(1L, int(msg_offset & 63))) AS mask")
    )
    boundary_masks = masks.selectExpr(
        "*",
        "mask & ~shiftleft(mask, 1) AS starts",
        "mask & ~shiftrightunsigned(mask, 1) AS ends",
    )
    bits = boundary_masks.withColumn("bit", F.expr("explode(sequence(0, 63))"))
    return materialize_as_table(
        bits.where("getbit(starts | ends, bit) = 1").selectExpr(
            "partition_no",
            "base + bit AS msg_offset",
            "getbit(ends, bit) = 1 AS ends_run",
        )
    )
