"""End-to-end streaming job that matches pattern rules on raw messages and stores the results."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession

from rillwork.jobs.messages.parsing import (
    ALLOWED_DELAY,
    IS_INVALID,
    IS_VALID,
    POSITION_COLUMNS,
    QUARANTINE,
    SEND_ORDER,
    parse_messages,
)
from rillwork.jobs.signals.rules import (
    load_rules,
    build_rule_pattern,
    join_signals_to_rules,
)
from rillwork.operators.patterns import Matcher, Outcome
from rillwork.sinks import Target, open_store
from rillwork.sinks.store import Table, Write
from rillwork.sources.streams import open_topic
from rillwork.sources.tables import Source, read_table, table_path
from rillwork.streaming.job import StreamJob
from rillwork.streaming.offsets import deduplicate_by_offset
from rillwork.streaming.ordering import (
    WatermarkedBatch,
    admit_within_delay,
    buffer_until_watermark,
)
from rillwork.streaming.patterns import match_micro_batch
from rillwork.streaming.replay import Replay
from rillwork.streaming.state import State

MATCHES = Table(
    "message_matches",
    "rule_id bigint, partition_no bigint, msg_offset bigint, matched_at timestamp, "
    "difference bigint",
)


def match_message_rules(
    spark: SparkSession,
    source: Source,
    output: Target,
    progress: str,
    rules: Source,
    allowed_delay: timedelta = ALLOWED_DELAY,
) -> StreamJob:
    """Parse messages, order them by event time and match them against the stored pattern rules.

    A partition may lag by up to `allowed_delay`. Valid messages that arrive later are excluded
    from matching.
    """
    rules_df = load_rules(spark, rules).select(
        "rule_id", "signal_name", "expected_value"
    )
    matcher = Matcher(build_rule_pattern(), ["rule_id"], SEND_ORDER)

    def process_batch(messages: DataFrame, state: State) -> list[Write]:
        parsed = deduplicate_by_offset(
            parse_messages(messages).drop("message"), state, POSITION_COLUMNS
        )
        on_time = admit_within_delay(
            parsed.where(IS_VALID), state, "sent_at", allowed_delay
        )
        ready = buffer_until_watermark(on_time, state, "sent_at").rows
        signals = ready.selectExpr(
            *SEND_ORDER, "name AS signal_name", "value AS signal_value"
        )
        candidates = WatermarkedBatch(
            join_signals_to_rules(signals, rules_df), on_time.watermark
        )
        matches = Outcome.MATCHED.of(
            match_micro_batch(candidates, state, matcher)
        ).selectExpr(
            "rule_id",
            "start.partition_no",
            "start.msg_offset",
            "end.sent_at AS matched_at",
            "bigint(end.signal_value) - start.signal_value AS difference",
        )
        return [MATCHES.append(matches), QUARANTINE.append(parsed.where(IS_INVALID))]

    topic = open_topic(spark, source).select(*SEND_ORDER, "payload")
    return StreamJob(topic, process_batch, open_store(spark, output), progress)


def message_rule_matches_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the topic with a restart, and return the matches for the stored rules."""
    replay = Replay(read_table(spark, data_dir, "topic_messages"), order_by="sent_at")
    job = match_message_rules(
        spark, *replay.locations, table_path(data_dir, "pattern_rules")
    )
    return replay.run(job).read(MATCHES)
