"""Batch frequency counts and alerts over historical actions."""

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession

from rillwork.functions.times import HOUR, SECOND
from rillwork.jobs.actions.keys import (
    KEY_COUNTER,
    KEY_FIELDS,
    ALLOWED_FIELDS,
    ARRIVAL_ORDER,
    to_keyed_actions,
)
from rillwork.jobs.rule_reports import report_invalid_rules
from rillwork.operators.backtests import count_hits
from rillwork.operators.counters import Counter
from rillwork.operators.frequency_rules import (
    CompoundRule,
    EventCount,
    FrequencyRule,
    SharedCounters,
    rule_alerts,
)
from rillwork.operators.rules import RuleFunction, RuleSet
from rillwork.plans.scratch import create_scratch_folder
from rillwork.sinks import Target, open_store
from rillwork.sources.bounded import empty_dataframe
from rillwork.sources.tables import SCHEMAS, Source, open_table, read_table, table_path

ALERT_THRESHOLD = 100
CANDIDATE_PERIODS_SECONDS = [60, 3600, 86_400]
CANDIDATE_THRESHOLDS = [10, 100, 1000, 10_000]

BUSY_USER_OR_ADDRESS = """
    action_name <> 'browse' AND (
        event_count('1','hour',fields('userid')) >= 100
        OR event_count('10','minute',fields('ip'))
            - event_count('10','minute',fields('ip,userid')) >= 5)"""

# Counter for the output of `SharedCounters.fan_out`.
RULE_COUNTER = Counter(SharedCounters.KEYS, *ARRIVAL_ORDER)


def load_frequency_rules(
    spark: SparkSession, rules: Source, report: Target
) -> Mapping[int, FrequencyRule]:
    """Load the valid frequency rules from a `rule_texts` table and report the invalid ones."""
    rule_texts = open_table(spark, rules, "rule_texts")
    rule_set = RuleSet.load(rule_texts, "user_actions", FrequencyRule.from_text)
    report_invalid_rules(rule_set, open_store(spark, report))
    return rule_set.valid


def apply_frequency_rules(
    spark: SparkSession, source: Source, rules: Source, report: Target
) -> DataFrame:
    """Return an alert for each historical action and valid rule whose threshold it reaches."""
    rules_by_id = load_frequency_rules(spark, rules, report)
    actions = open_table(spark, source, "user_actions")
    alerts = rule_alerts(
        _compute_period_counts(actions, [rule.count for rule in rules_by_id.values()]),
        rules_by_id,
    )
    return alerts.select("rule_id", "action_id", "counter_key", "period_count")


def compile_compound_rule(
    spark: SparkSession, rule: str, functions: Sequence[RuleFunction]
) -> CompoundRule:
    """Compile a rule over action fields and event counts, raising `InvalidRule` if invalid."""
    schema_df = empty_dataframe(spark, SCHEMAS["user_actions"]).select(*ALLOWED_FIELDS)
    return CompoundRule.from_text(rule, schema_df, *functions)


def apply_compound_rule(
    spark: SparkSession,
    source: Source,
    rule: str,
    functions: Sequence[RuleFunction] = (),
) -> DataFrame:
    """Return the historical actions that match a rule over action fields and event counts.

    The result includes the count columns, numbered in order of first appearance in the rule.
    """
    compiled = compile_compound_rule(spark, rule, functions)
    counts = _compute_period_counts(
        open_table(spark, source, "user_actions"), compiled.count_columns
    )
    alerts = compiled.alerts(counts, "action_id")
    return alerts.select("action_id", *compiled.count_columns.values())


def compound_rule_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag non-browse actions from high-volume users or IPs with heavy traffic from other users."""
    return apply_compound_rule(
        spark, table_path(data_dir, "user_actions"), BUSY_USER_OR_ADDRESS
    )


def frequency_rule_set_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the alerts raised by all stored frequency rules."""
    source = table_path(data_dir, "user_actions")
    rules = table_path(data_dir, "rule_texts")
    return apply_frequency_rules(
        spark, source, rules, create_scratch_folder(spark, "rule-report")
    )


def action_trailing_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each action's trailing one-hour event count, keyed by user, IP and action name."""
    actions = read_table(spark, data_dir, "user_actions").where(
        "event_time IS NOT NULL"
    )
    counter = Counter(KEY_FIELDS.split(","), "event_time", "action_id")
    return counter.trailing_counts(actions, hour_count=HOUR).select(
        "action_id", "hour_count"
    )


def alert_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group each key's consecutive alerts into one row, so each incident is reported once."""
    actions = to_keyed_actions(read_table(spark, data_dir, "user_actions"))
    return KEY_COUNTER.episodes(actions, HOUR, ALERT_THRESHOLD)


def alert_threshold_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest each candidate period and threshold, counting alerts and distinct alerted keys."""
    actions = to_keyed_actions(read_table(spark, data_dir, "user_actions"))
    periods = {
        f"count_{seconds}": seconds * SECOND for seconds in CANDIDATE_PERIODS_SECONDS
    }
    grid = {
        (seconds, threshold): f"count_{seconds} >= {threshold}"
        for seconds in CANDIDATE_PERIODS_SECONDS
        for threshold in CANDIDATE_THRESHOLDS
    }
    counts = KEY_COUNTER.trailing_counts(actions, **periods)
    hits = count_hits(counts, ["counter_key"], ["period_seconds", "threshold"], grid)
    return hits.selectExpr(
        "period_seconds", "threshold", "hits AS alerts", "keys_hit AS alerted_keys"
    )


def _compute_period_counts(
    actions: DataFrame, count_specs: Iterable[EventCount]
) -> DataFrame:
    """Return one row per action and count spec, with its trailing `period_count`."""
    counters = SharedCounters(count_specs, ALLOWED_FIELDS)
    events = counters.fan_out(actions, *actions.columns)
    return RULE_COUNTER.trailing_counts(events, period_count=counters.PERIOD)
