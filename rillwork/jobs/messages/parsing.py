"""Strict parsing of `name,integer` payloads: no quoting, no trimming, extra fields ignored."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rillwork.functions.text import is_integer, parse_strict_int, decode_utf8
from rillwork.plans.scratch import create_scratch_folder
from rillwork.sinks.store import Table
from rillwork.sources.tables import Source, open_table, table_path

POSITION_COLUMNS = ["partition_no", "msg_offset"]
SEND_ORDER = ["sent_at", *POSITION_COLUMNS]
ALLOWED_DELAY = timedelta(seconds=5)
IS_VALID = "value IS NOT NULL"
IS_INVALID = "value IS NULL"

QUARANTINE = Table(
    "bad_messages",
    "partition_no bigint, msg_offset bigint, payload binary, verdict string",
)

# Unlike split_part, substring_index operates on bytes and avoids allocating an array of fields.
_SECOND_FIELD = """CASE WHEN contains(message, ',')
    THEN substring_index(substring_index(message, ',', 2), ',', -1) END"""

# Matches messages with at most one field, ignoring trailing empty fields.
_NO_SECOND_FIELD = r"\A[^,]*+,*+\z"


def parse_messages(messages: DataFrame) -> DataFrame:
    """Add the decoded `message`, its parse status (`verdict`) and, if valid, `name` and `value`."""
    message = F.col("message")
    raw_value = F.col("_second")
    parse_status = (
        F.when(F.col("payload").isNull(), "null_payload")
        .when(message.isNull(), "bad_encoding")
        .when(F.col("value").isNotNull(), "ok")
        .when(message.rlike(_NO_SECOND_FIELD), "missing_value")
        .when(is_integer(raw_value), "out_of_range")
        .otherwise("not_integer")
    )
    name = F.expr("if(value IS NULL, NULL, substring_index(message, ',', 1))")
    return (
        messages.withColumn("message", decode_utf8("payload"))
        .withColumn("_second", F.expr(_SECOND_FIELD))
        .withColumn("value", parse_strict_int(raw_value))
        .withColumns({"verdict": parse_status, "name": name})
        .drop("_second")
    )


def parse_valid_messages(messages: DataFrame) -> DataFrame:
    """Return the partition, offset, `sent_at`, `name` and `value` of each valid message."""
    return (
        parse_messages(messages)
        .where(IS_VALID)
        .select(*POSITION_COLUMNS, "sent_at", "name", "value")
    )


def check_messages(spark: SparkSession, source: Source, quarantine: str) -> DataFrame:
    """Return each message's parse result, and quarantine invalid ones with their raw payloads."""
    messages = open_table(spark, source, "topic_messages").select(
        *POSITION_COLUMNS, "payload"
    )
    parsed = parse_messages(messages.distinct())
    parsed.where(IS_INVALID).select(*QUARANTINE.schema.names).write.parquet(quarantine)
    return parsed.select(*POSITION_COLUMNS, "message", "verdict", "name", "value")


def message_parse_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each message with its parsed fields or rejection reason."""
    quarantine_path = f"{create_scratch_folder(spark, 'verdicts')}/{QUARANTINE.name}"
    return check_messages(
        spark, table_path(data_dir, "topic_messages"), quarantine_path
    )
