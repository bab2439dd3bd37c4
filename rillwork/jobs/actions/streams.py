"""Frequency alerts on a stream of actions ordered by arrival time."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rillwork.functions.times import MINUTE
from rillwork.jobs.actions.history import (
    ALERT_THRESHOLD,
    RULE_COUNTER,
    compile_compound_rule,
    load_frequency_rules,
)
from rillwork.jobs.actions.keys import (
    KEY_COUNTER,
    KEY_FIELDS,
    ALLOWED_FIELDS,
    ARRIVAL_ORDER,
    to_keyed_actions,
)
from rillwork.operators.frequency_rules import (
    CompoundRule,
    EventCount,
    FrequencyRule,
    SharedCounters,
    rule_alerts,
)
from rillwork.operators.rules import RuleFunction
from rillwork.plans.scratch import persist_to_disk
from rillwork.sinks import Target, open_store
from rillwork.sinks.store import Table, Write
from rillwork.sources.streams import open_stream
from rillwork.sources.tables import Source, read_table, table_path
from rillwork.streaming.counters import (
    update_fixed_period_counts,
    update_trailing_counts,
)
from rillwork.streaming.job import StreamJob
from rillwork.streaming.ordering import WatermarkedBatch, admit_ordered_rows
from rillwork.streaming.replay import Replay
from rillwork.streaming.state import State

SEVERE_THRESHOLD = 10_000

NETWORK = RuleFunction(
    "network", "address", r"regexp_replace(coalesce(address, ''), r'[.:][^.:]*\z', '')"
)
BUSY_KEY_OR_NETWORK_LOGIN = """
    event_count('1','hour',fields('userid,ip,action_name')) >= 100
    OR (action_name = 'login' AND event_count('10','minute',network(ip)) >= 30)"""

ALERTS = Table(
    "alerts",
    "action_id bigint, received_at timestamp, counter_key string, period_count bigint, "
    "severe boolean",
)
PERIOD_ALERTS = Table(
    "period_alerts",
    "counter_key string, period_start timestamp, trigger_id bigint, triggered_at timestamp, "
    "events bigint",
    key=["counter_key", "period_start"],
)
RULE_ALERTS = Table(
    "rule_alerts",
    "rule_id bigint, action_id bigint, counter_key string, period_count bigint",
)


def alert_on_frequency(
    spark: SparkSession,
    source: Source,
    output: Target,
    progress: str,
    fields: str = KEY_FIELDS,
    period: int = 1,
    unit: str = "hour",
    threshold: int = ALERT_THRESHOLD,
    severe_threshold: int = SEVERE_THRESHOLD,
    granularity: timedelta | None = None,
) -> StreamJob:
    """Alert on each action whose key has at least `threshold` events in the trailing window.

    Counts are exact unless `granularity` is set. State is then one row per key and bucket of that
    duration, regardless of volume, and an action may be counted for up to one extra bucket.
    """
    duration = _validate_rule_period(fields, period, unit, threshold)

    def process_batch(actions: DataFrame, state: State) -> list[Write]:
        batch = admit_ordered_rows(persist_to_disk(actions), state, ARRIVAL_ORDER)
        counts = update_trailing_counts(
            batch, state, KEY_COUNTER, duration, granularity
        )
        alerts = counts.where(F.col("period_count") >= threshold)
        is_severe = F.col("period_count") >= severe_threshold
        return [ALERTS.append(alerts.withColumn("severe", is_severe))]

    keyed_stream = to_keyed_actions(open_stream(spark, source, "user_actions"), fields)
    return StreamJob(keyed_stream, process_batch, open_store(spark, output), progress)


def alert_once_per_period(
    spark: SparkSession,
    source: Source,
    output: Target,
    progress: str,
    fields: str = KEY_FIELDS,
    period: int = 1,
    unit: str = "hour",
    threshold: int = ALERT_THRESHOLD,
) -> StreamJob:
    """Upsert one alert per key and tumbling window once its count reaches `threshold`.

    The alert's `events` count is updated until the window closes.
    """
    duration = _validate_rule_period(fields, period, unit, threshold)

    def process_batch(actions: DataFrame, state: State) -> list[Write]:
        batch = admit_ordered_rows(actions, state, ARRIVAL_ORDER)
        counts = update_fixed_period_counts(
            batch, state, KEY_COUNTER, duration, threshold
        )
        alerts = counts.where("trigger_id IS NOT NULL").withColumnRenamed(
            "period_count", "events"
        )
        return [PERIOD_ALERTS.upsert(alerts)]

    keyed_stream = to_keyed_actions(open_stream(spark, source, "user_actions"), fields)
    return StreamJob(keyed_stream, process_batch, open_store(spark, output), progress)


def alert_by_rules(
    spark: SparkSession, source: Source, output: Target, progress: str, rules: Source
) -> StreamJob:
    """Evaluate all valid frequency rules from a table in one job and report the invalid ones."""
    store = open_store(spark, output)
    rules_by_id = load_frequency_rules(spark, rules, store)
    counters = SharedCounters(
        [rule.count for rule in rules_by_id.values()], ALLOWED_FIELDS
    )

    def process_batch(actions: DataFrame, state: State) -> list[Write]:
        return [
            RULE_ALERTS.append(
                rule_alerts(
                    _compute_period_counts(actions, state, counters), rules_by_id
                )
            )
        ]

    return StreamJob(
        open_stream(spark, source, "user_actions"), process_batch, store, progress
    )


def alert_by_compound_rule(
    spark: SparkSession,
    source: Source,
    output: Target,
    progress: str,
    rule: str,
    functions: Sequence[RuleFunction] = (),
) -> StreamJob:
    """Alert on each action that matches a rule over its fields, event counts and custom functions.

    The rule is compiled eagerly, so an invalid rule raises `InvalidRule` before the job starts.
    """
    compiled = compile_compound_rule(spark, rule, functions)
    counters = SharedCounters(compiled.count_columns, ALLOWED_FIELDS)

    def process_batch(actions: DataFrame, state: State) -> list[Write]:
        counts = _compute_period_counts(actions, state, counters, *compiled.fields)
        return [
            compound_alerts_table(compiled).append(compiled.alerts(counts, "action_id"))
        ]

    actions = open_stream(spark, source, "user_actions")
    return StreamJob(actions, process_batch, open_store(spark, output), progress)


def compound_alerts_table(rule: CompoundRule) -> Table:
    """Define a rule's alerts table, with columns for each count and its grouping key."""
    column_defs = [
        f"{name} bigint, {name}_key string" for name in rule.count_columns.values()
    ]
    return Table("compound_alerts", ", ".join(["action_id bigint", *column_defs]))


def compound_rule_alerts_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag actions from high-volume keys and logins from high-volume networks, across a restart."""
    replay = _replay_in_arrival_order(spark, data_dir)
    args = (BUSY_KEY_OR_NETWORK_LOGIN, [NETWORK])
    store = replay.run(alert_by_compound_rule(spark, *replay.locations, *args))
    return store.read(
        compound_alerts_table(compile_compound_rule(spark, *args))
    ).selectExpr(
        "action_id",
        "count_1 AS hour_count",
        "count_2_key AS network",
        "count_2 AS network_count",
    )


def frequency_alert_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag actions whose key has at least 100 events in the trailing hour, across a restart."""
    replay = _replay_in_arrival_order(spark, data_dir)
    alerts = replay.run(alert_on_frequency(spark, *replay.locations)).read(ALERTS)
    return alerts.withColumnRenamed("period_count", "hour_count")


def approx_frequency_alert_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate trailing-hour alerts with at most 61 buckets per key (up to one extra minute)."""
    replay = _replay_in_arrival_order(spark, data_dir)
    job = alert_on_frequency(spark, *replay.locations, granularity=MINUTE)
    alerts = replay.run(job).read(ALERTS)
    return alerts.selectExpr("action_id", "counter_key", "period_count AS estimate")


def fixed_hour_alerts_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Alert once per key and hourly tumbling window with at least 100 actions, across a restart."""
    replay = _replay_in_arrival_order(spark, data_dir)
    alerts = replay.run(alert_once_per_period(spark, *replay.locations)).read(
        PERIOD_ALERTS
    )
    return alerts.withColumnRenamed("period_start", "hour_start")


def frequency_rule_set_alerts_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the streaming alerts raised by all stored frequency rules, across a restart."""
    replay = _replay_in_arrival_order(spark, data_dir)
    job = alert_by_rules(spark, *replay.locations, table_path(data_dir, "rule_texts"))
    return replay.run(job).read(RULE_ALERTS)


def _compute_period_counts(
    actions: DataFrame, state: State, counters: SharedCounters, *passthrough_cols: str
) -> DataFrame:
    """Return one row per new action and count spec, with its trailing `period_count`."""
    batch = admit_ordered_rows(actions, state, ARRIVAL_ORDER)
    events = counters.fan_out(batch.rows, *ARRIVAL_ORDER, *passthrough_cols)
    event_batch = WatermarkedBatch(persist_to_disk(events), batch.watermark)
    return update_trailing_counts(event_batch, state, RULE_COUNTER, counters.PERIOD)


def _validate_rule_period(
    fields: str, period: int, unit: str, threshold: int
) -> timedelta:
    return FrequencyRule(EventCount.of(fields, period, unit), threshold).count.period


def _replay_in_arrival_order(spark: SparkSession, data_dir: str) -> Replay:
    actions = read_table(spark, data_dir, "user_actions").select(
        *ARRIVAL_ORDER, *ALLOWED_FIELDS
    )
    return Replay(actions, order_by="received_at")
