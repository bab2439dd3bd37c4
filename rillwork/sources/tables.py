"""The input tables and their declared schemas."""

from pyspark.sql import DataFrame, SparkSession

SCHEMAS = {
    "book_catalog": (
        "book_id bigint, title string, authors string, pub_year int, create_at timestamp_ntz"
    ),
    "book_feed": "feed_id bigint, book_id bigint, title string, authors string, pub_year int",
    "custom_patterns": (
        "pattern_id bigint, key_fields array<string>, within_ms bigint, "
        "stages array<struct<name string, strict boolean, condition string>>"
    ),
    "events": "event_id bigint, ts timestamp_ntz, user_id bigint, event_type string",
    "keyed_readings": "reading_id bigint, meter_id bigint, reading bigint",
    "pattern_rule_changes": (
        "change_id bigint, rule_id bigint, changed_at timestamp, deleted boolean, "
        "signal_name string, expected_value int, within_ms bigint"
    ),
    "pattern_rules": (
        "rule_id bigint, signal_name string, expected_value int, within_ms bigint, "
        "created_at timestamp"
    ),
    "payments": (
        "payment_id bigint, paid_at timestamp, userid string, channel string, "
        "price decimal(18,2), discount decimal(9,6), price_limit decimal(18,2), disputed boolean"
    ),
    "rule_texts": "rule_id bigint, applies_to string, rule_text string",
    "signal_events": (
        "signal_id bigint, source_id bigint, signal_name string, signal_value int, epoch_ms bigint"
    ),
    "text_lines": "line_id bigint, received_at timestamp, line_text string",
    "topic_messages": (
        "msg_offset bigint, partition_no bigint, sent_at timestamp, msg_key binary, payload binary"
    ),
    "trade_events": (
        "event_id bigint, account_id bigint, trade_type string, price decimal(12,2), "
        "event_time timestamp"
    ),
    "user_actions": (
        "action_id bigint, received_at timestamp, event_time timestamp, userid string, "
        "ip string, phone string, action_name string"
    ),
    "word_tallies": "tally int, word string, feed string",
}

# A job's input source: a path or URL, or an existing DataFrame.
Source = str | DataFrame


def table_path(data_dir: str, name: str) -> str:
    """Return the path of a table stored as `<name>.parquet` under `data_dir`."""
    return f"{data_dir}/{name}.parquet"


def open_table(spark: SparkSession, source: Source, name: str) -> DataFrame:
    """Read Parquet files with the declared schema of the table `name`."""
    if isinstance(source, DataFrame):
        return source
    return spark.read.schema(SCHEMAS[name]).parquet(source)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the table `name` from `data_dir`."""
    return open_table(spark, table_path(data_dir, name), name)
