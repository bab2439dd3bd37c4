"""Batch jobs that apply stored pattern rules to historical signals."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rillwork.jobs.signals.rules import (
    RULE_BOUND_SQL,
    TIME_ORDER,
    build_rule_pattern,
    join_signals_to_rules,
)
from rillwork.operators.patterns import Matcher
from rillwork.sources.tables import read_table


def rule_patterns_by_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the matches per rule and source, using each rule's own time bound."""
    signals = read_table(spark, data_dir, "signal_events").dropna(
        subset=["source_id", "epoch_ms"]
    )
    rules = read_table(spark, data_dir, "pattern_rules").drop("created_at")
    matcher = Matcher(
        build_rule_pattern(RULE_BOUND_SQL), ["rule_id", "source_id"], TIME_ORDER
    )
    joined = join_signals_to_rules(signals, rules).drop("signal_name", "signal_value")
    return matcher.matches(joined).selectExpr(
        "rule_id",
        "source_id",
        "start.signal_id AS start_id",
        "end.signal_id AS end_id",
        "end.epoch_ms - start.epoch_ms AS delay_ms",
    )


def rule_pattern_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each rule's start, match, timeout and distinct end counts, and mean match delay."""
    signals = read_table(spark, data_dir, "signal_events").dropna(subset=["epoch_ms"])
    rules = read_table(spark, data_dir, "pattern_rules")
    joined = join_signals_to_rules(signals, rules).select(
        "rule_id", *TIME_ORDER, "is_expected"
    )
    attempts = Matcher(build_rule_pattern(), ["rule_id"], TIME_ORDER).attempts(joined)

    per_end = attempts.groupBy("rule_id", F.col("end.signal_id").alias("end_id")).agg(
        F.count("*").alias("starts"),
        F.sum(F.expr("end.epoch_ms - start.epoch_ms")).alias("delays"),
    )
    match_count = F.sum(F.expr("if(end_id IS NULL, 0, starts)"))
    per_rule = per_end.groupBy("rule_id").agg(
        F.sum("starts").alias("starts"),
        match_count.alias("matches"),
        (F.sum("starts") - match_count).alias("timeouts"),
        F.count("end_id").alias("distinct_ends"),
        F.try_divide(F.sum("delays"), match_count).alias("mean_delay_ms"),
    )
    all_rules = rules.select("rule_id").join(per_rule, "rule_id", "left")
    return all_rules.fillna(0, ["starts", "matches", "timeouts", "distinct_ends"])
