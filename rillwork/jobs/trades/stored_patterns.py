"""Batch matching of trades against a table of patterns, each with its own keys and time bound."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rillwork.jobs.rule_reports import report_invalid_rules
from rillwork.jobs.trades.patterns import TIME_ORDER
from rillwork.operators.patterns import Outcome
from rillwork.operators.patterns.stored import PatternTable
from rillwork.plans.joins import lookup_join
from rillwork.plans.scratch import create_scratch_folder
from rillwork.sinks import Target, open_store
from rillwork.sinks.store import Table
from rillwork.sources.bounded import from_records
from rillwork.sources.tables import Source, open_table, read_table, table_path

MATCHED_EVENTS = Table(
    "matched_events",
    "pattern_id bigint, match_id bigint, stage_no int, stage string, event_id bigint",
)


def match_pattern_table(
    spark: SparkSession, source: Source, pattern_source: Source, output: Target
) -> DataFrame:
    """Match every pattern in a table in event-time order and store the matched events.

    `match_id` is the id of the match's first event, and `stage_no` is zero-based. Invalid
    patterns are written to the `invalid_patterns` table with their validation error.
    """
    definitions = open_table(spark, pattern_source, "custom_patterns")
    pattern_table = PatternTable(
        definitions, open_table(spark, source, "trade_events"), TIME_ORDER
    )
    store = open_store(spark, output)
    report_invalid_rules(pattern_table.patterns, store, "invalid_patterns")

    matched_events = Outcome.MATCHED.of(
        pattern_table.attempts(events_of=[Outcome.MATCHED])
    ).selectExpr(
        "pattern_id",
        "events[0].event_id AS match_id",
        "posexplode(events.event_id) AS (stage_no, event_id)",
    )
    stage_records = [
        (pattern_id, *stage)
        for pattern_id, pattern in pattern_table.patterns.valid.items()
        for stage in enumerate(pattern.names)
    ]
    stages = from_records(
        spark, stage_records, "pattern_id bigint, stage_no int, stage string"
    )
    store.commit(
        [
            MATCHED_EVENTS.replace(
                lookup_join(matched_events, stages, ["pattern_id", "stage_no"])
            )
        ]
    )
    return store.read(MATCHED_EVENTS)


def stored_pattern_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the matched events for every valid pattern in `custom_patterns`."""
    sources = (
        table_path(data_dir, name) for name in ("trade_events", "custom_patterns")
    )
    return match_pattern_table(
        spark, *sources, create_scratch_folder(spark, "stored-patterns")
    )


def stored_pattern_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return outcome counts and any validation error for each pattern in `custom_patterns`."""
    trades = read_table(spark, data_dir, "trade_events")
    pattern_table = PatternTable(
        read_table(spark, data_dir, "custom_patterns"), trades, TIME_ORDER
    )
    validation_records = [
        (pattern_id, None) for pattern_id in pattern_table.patterns.valid
    ]
    validation_records += [
        (invalid.rule_id, invalid.problem) for invalid in pattern_table.patterns.invalid
    ]
    validation_results = from_records(
        spark, validation_records, "pattern_id bigint, problem string"
    )
    by_pattern = pattern_table.attempts(events_of=[]).groupBy("pattern_id")
    outcome_counts = by_pattern.agg(
        F.count("*").alias("attempts"),
        F.count_if(F.col("outcome") == Outcome.MATCHED.value).alias("matches"),
        F.count_if(F.col("outcome") == Outcome.TIMEOUT.value).alias("timeouts"),
        F.count_if(F.col("outcome") == Outcome.BROKEN.value).alias("broken"),
    )
    return validation_results.join(outcome_counts, "pattern_id", "left").fillna(0)
