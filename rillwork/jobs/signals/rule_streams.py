"""Pattern matching on signal streams with rules that are static, reloaded on restart or live."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rillwork.functions.text import format_tuple
from rillwork.jobs.signals.rules import (
    RULE_BOUND_SQL,
    TIME_ORDER,
    ceil_epoch_ms_sql,
    load_rules,
    build_rule_pattern,
    build_rule_versions,
    join_signals_to_rules,
)
from rillwork.operators.patterns import Matcher, Outcome
from rillwork.plans.joins import lookup_join
from rillwork.plans.scratch import materialize_as_table, create_scratch_folder
from rillwork.sinks import Target, open_store
from rillwork.sinks.store import Table, Write
from rillwork.sources.streams import open_stream
from rillwork.sources.tables import Source, open_table, read_table, table_path
from rillwork.streaming.job import StreamJob
from rillwork.streaming.ordering import WatermarkedBatch, admit_ordered_rows, split_late
from rillwork.streaming.patterns import match_micro_batch
from rillwork.streaming.replay import Replay
from rillwork.streaming.state import State

MATCHES = Table(
    "rule_matches",
    "rule_id bigint, start_id bigint, end_id bigint, label string, difference bigint",
)
PRINTED_MATCHES = Table("printed_matches", "printed string", text=True)

_RULE_DEFINITION_COLUMNS = ["rule_id", "signal_name", "expected_value"]


def match_rules(
    spark: SparkSession, source: Source, output: Target, progress: str, rules: Source
) -> StreamJob:
    """Load rules once and match them against signals that arrive in `signal_id` order.

    Event times are expected to be ascending, and late signals are dropped. Matches are written
    as a table and as `(label,difference)` lines.
    """
    snapshot = load_rules(spark, rules).select(*_RULE_DEFINITION_COLUMNS)
    matcher = Matcher(build_rule_pattern(), ["rule_id"], TIME_ORDER)

    def process_batch(signals: DataFrame, state: State) -> list[Write]:
        on_time, _ = split_late(signals, state, "signal_id", "epoch_ms")
        matches = _select_matches(
            match_micro_batch(
                _join_arrivals_to_rules(on_time, snapshot), state, matcher
            )
        )
        formatted = matches.withColumn("printed", format_tuple("label", "difference"))
        return [MATCHES.append(matches), PRINTED_MATCHES.append(formatted)]

    return StreamJob(
        _read_timestamped_signals(spark, source),
        process_batch,
        open_store(spark, output),
        progress,
    )


def match_rules_from_creation(
    spark: SparkSession,
    source: Source,
    output: Target,
    progress: str,
    rules: Source,
    created_by_ms: int | None = None,
) -> StreamJob:
    """Match each rule, starting at its `created_at`, against signals in event-time order.

    Every run reloads the rules, limited to those created by `created_by_ms` (epoch ms) if given.
    Partial matches are keyed by rule, so they survive a restart that adds rules.
    """
    active_from = F.expr(ceil_epoch_ms_sql("created_at")).alias("active_from_ms")
    snapshot = load_rules(spark, rules).select(*_RULE_DEFINITION_COLUMNS, active_from)
    if created_by_ms is not None:
        snapshot = snapshot.where(F.col("active_from_ms") <= created_by_ms)
    matcher = Matcher(
        build_rule_pattern(starts_if="epoch_ms >= active_from_ms"),
        ["rule_id"],
        TIME_ORDER,
    )

    def process_batch(signals: DataFrame, state: State) -> list[Write]:
        joined = _join_arrivals_to_rules(
            admit_ordered_rows(signals, state, TIME_ORDER), snapshot
        )
        return [
            MATCHES.append(_select_matches(match_micro_batch(joined, state, matcher)))
        ]

    return StreamJob(
        _read_timestamped_signals(spark, source),
        process_batch,
        open_store(spark, output),
        progress,
    )


def match_live_rules(
    spark: SparkSession,
    source: Source,
    output: Target,
    progress: str,
    rules: Source,
    changes: Source,
) -> StreamJob:
    """Match stored rules against signals in event-time order, applying live updates from `changes`.

    Each micro-batch rereads the changelog. A change takes effect at its `changed_at` in event time,
    or as soon as it is read if the stream is already past that time. A match must start and end
    under the same rule version, so an update or delete discards the rule's partial matches.
    """
    base_rules = load_rules(spark, rules)
    matcher = Matcher(
        build_rule_pattern(RULE_BOUND_SQL), ["rule_id", "from_ms"], TIME_ORDER
    )

    def process_batch(signals: DataFrame, state: State) -> list[Write]:
        versions = build_rule_versions(
            base_rules, open_table(spark, changes, "pattern_rule_changes")
        )
        if (max_event_time := state.values.get("highest_time")) is not None:
            versions = versions.where(
                f"until_ms IS NULL OR until_ms > {max_event_time}"
            )
        versions = materialize_as_table(versions)

        def drop_stale_matches(partial_matches: DataFrame) -> DataFrame:
            return lookup_join(
                partial_matches, versions.select(*matcher.keys), matcher.keys
            )

        joined = _join_arrivals_to_rules(
            admit_ordered_rows(signals, state, TIME_ORDER), versions
        )
        active = joined.rows.where(
            "epoch_ms >= from_ms AND (epoch_ms < until_ms) IS NOT FALSE"
        )
        batch = WatermarkedBatch(active.drop("until_ms"), joined.watermark)
        attempts = match_micro_batch(batch, state, matcher, revise=drop_stale_matches)
        return [MATCHES.append(_select_matches(attempts))]

    return StreamJob(
        _read_timestamped_signals(spark, source),
        process_batch,
        open_store(spark, output),
        progress,
    )


def rule_patterns_live_edits_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the matches from one continuous run, appending to the rule changelog as it runs."""
    signals = read_table(spark, data_dir, "signal_events").dropna(subset=["epoch_ms"])
    replay = Replay(signals, order_by="epoch_ms")
    log_dir = create_scratch_folder(spark, "rule-changes")
    pending_changes = read_table(spark, data_dir, "pattern_rule_changes")
    job = match_live_rules(
        spark, *replay.locations, table_path(data_dir, "pattern_rules"), log_dir
    )
    query = job.start(interval=timedelta(milliseconds=100))
    try:
        for part in replay.parts():
            is_due = F.unix_millis("changed_at") <= _get_max_epoch_ms(spark, part)
            pending_changes.where(is_due).write.parquet(log_dir, mode="append")
            pending_changes = pending_changes.where(~is_due)
            replay.deliver(part)
            query.processAllAvailable()
    finally:
        query.stop()
    return job.output.read(MATCHES)


def rule_pattern_match_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the matches of the stored rules against on-time signals, across a restart."""
    replay = Replay(read_table(spark, data_dir, "signal_events"), order_by="signal_id")
    job = match_rules(spark, *replay.locations, table_path(data_dir, "pattern_rules"))
    return replay.run(job).read(MATCHES)


def rule_patterns_reload_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the matches from several runs, each loading the rules as of its last signal."""
    signals = read_table(spark, data_dir, "signal_events").dropna(subset=["epoch_ms"])
    rules_path = table_path(data_dir, "pattern_rules")
    replay = Replay(signals, order_by="epoch_ms")
    for part in replay.parts():
        max_event_time = _get_max_epoch_ms(spark, part)
        replay.deliver(part)
        match_rules_from_creation(
            spark, *replay.locations, rules_path, max_event_time
        ).catch_up()
    return (
        open_store(spark, replay.output)
        .read(MATCHES)
        .select("rule_id", "start_id", "end_id")
    )


def _get_max_epoch_ms(spark: SparkSession, path: str) -> int:
    return open_table(spark, path, "signal_events").agg(F.max("epoch_ms")).first()[0]


def _read_timestamped_signals(spark: SparkSession, source: Source) -> DataFrame:
    signals = open_stream(spark, source, "signal_events")
    return signals.where("epoch_ms IS NOT NULL").drop("source_id")


def _join_arrivals_to_rules(
    batch: WatermarkedBatch, rules: DataFrame
) -> WatermarkedBatch:
    return WatermarkedBatch(join_signals_to_rules(batch.rows, rules), batch.watermark)


def _select_matches(attempts: DataFrame) -> DataFrame:
    return Outcome.MATCHED.of(attempts).selectExpr(
        "rule_id",
        "start.signal_id AS start_id",
        "end.signal_id AS end_id",
        "concat(start.signal_name, '->', end.signal_name) AS label",
        "bigint(end.signal_value) - start.signal_value AS difference",
    )
