"""Streaming job tests that restart jobs between batches, so only checkpointed state persists."""

from datetime import UTC, datetime, timedelta
from functools import partial
from pathlib import Path

import pytest

from rillwork.functions.times import MINUTE
from rillwork.jobs.actions import streams as actions
from rillwork.jobs.messages import ingest
from rillwork.jobs.readings import streams as readings
from rillwork.jobs.signals import rule_streams
from rillwork.jobs.signals.rules import RULES
from rillwork.jobs.signals.sql import RULE_MATCHES_UNDER_EDITS
from rillwork.jobs.trades import streams as trades
from rillwork.jobs.words import streams as words
from rillwork.sources.bounded import from_records
from rillwork.sources.tables import SCHEMAS
from rillwork.streaming.patterns import PARTIAL_MATCHES
from rillwork.streaming.replay import MIN_DELIVERIES_SETTING
from tests.support import (
    StreamFixture,
    assert_rows,
    at,
    crash,
    run_sql,
    read_state,
    collect_tuples,
)


def read_output_lines(output_dir, table):
    files = Path(output_dir).glob(f"commit-*/{table.name}/part-*")
    return sorted(line for file in files for line in file.read_text().splitlines())


def test_partial_count_windows_survive_restarts_and_redeliveries(spark, tmp_path):
    stream = StreamFixture(tmp_path, "keyed_readings")
    first, second, third, *rest = [
        (n, 1, value) for n, value in enumerate([3, 5, 7, 4, 2])
    ]
    batches = [first], [first, second], [], [third], [second, *rest]
    stream.run(partial(readings.average_count_windows, spark), *batches)
    assert read_output_lines(stream.output, readings.PRINTED_MEANS) == [
        "(1,4)",
        "(1,5)",
    ]


@pytest.mark.parametrize("after_commit", [False, True])
def test_crash_recovery_updates_state_exactly_once(spark, tmp_path, after_commit):
    stream = StreamFixture(tmp_path, "keyed_readings")
    build_job = partial(readings.sum_readings, spark)
    stream.run(build_job, [(1, 1, 10)])
    stream.add((2, 1, 20))
    crash(build_job(*stream.locations), after_commit)
    job = stream.run(build_job, [(3, 1, 30)])
    sums_df = job.output.read(readings.RUNNING_SUMS)
    assert_rows(sums_df, [(1, 1, 1, 10), (2, 1, 2, 30), (3, 1, 3, 60)])
    assert not list(tmp_path.glob("**/_staging*"))


def test_new_checkpoint_location_reprocesses_input(spark, tmp_path):
    stream = StreamFixture(tmp_path, "keyed_readings")
    stream.run(partial(readings.increment_readings, spark), [(1, 1, 1)])
    job = readings.increment_readings(
        spark, str(stream.inbox), stream.output, str(tmp_path / "fresh")
    )
    job.catch_up()
    assert_rows(job.output.read(readings.INCREMENTED), [(1, 1, 2)] * 2)
    with pytest.raises(ValueError, match="progress location"):
        readings.increment_readings(spark, str(stream.inbox), stream.output, "")


def test_windows_are_emitted_once_on_close(spark, tmp_path):
    stream = StreamFixture(tmp_path, "text_lines")
    batches = [(1, at(0), "a b a")], [(2, at(4.999), "a"), (3, at(5), "a")]
    job = stream.run(
        partial(words.count_words_per_window, spark, close_after=timedelta(0)), *batches
    )
    assert read_output_lines(stream.output, words.PRINTED_COUNTS) == ["(a,3)", "(b,1)"]
    for _ in range(2):
        job.finish()
        assert read_output_lines(stream.output, words.PRINTED_COUNTS) == [
            "(a,1)",
            "(a,3)",
            "(b,1)",
        ]
    with pytest.raises(RuntimeError, match="ended"):
        job.catch_up()


@pytest.mark.parametrize("close_after", [None, timedelta(seconds=9)])
def test_late_arriving_line_is_counted_in_its_window(spark, tmp_path, close_after):
    stream = StreamFixture(tmp_path, "text_lines")
    build_job = partial(words.count_words_per_window, spark, close_after=close_after)
    job = stream.run(build_job, [(1, at(0), "a"), (2, at(10), "b")], [(3, at(1), "a")])
    job.finish()
    assert read_output_lines(stream.output, words.PRINTED_COUNTS) == ["(a,2)", "(b,1)"]
    assert_rows(
        job.output.read(words.WINDOW_COUNTS).select("printed"), [("(a,2)",), ("(b,1)",)]
    )


def test_text_files_are_read_once(spark, tmp_path):
    stream = StreamFixture(tmp_path, "text_lines")
    for name, text in [("first.txt", b"a b\n\n  \n"), ("second.txt", b"a c\rd\n")]:
        (stream.inbox / name).write_bytes(text)
        job = words.count_words_in_text_files(spark, *stream.locations)
        job.catch_up()
    job.finish()
    assert_rows(
        job.output.read(words.WORD_COUNTS), [("a", 2), ("b", 1), ("", 1), ("c\rd", 1)]
    )
    printed_df = job.output.read(words.PRINTED_COUNTS)
    assert_rows(printed_df, [("(a,2)",), ("(b,1)",), ("(,1)",), ("(c\rd,1)",)])


def test_processing_time_windows_count_each_line_once(spark, tmp_path):
    stream = StreamFixture(tmp_path, "text_lines")
    window = timedelta(milliseconds=1)
    for name in ("first.txt", "second.txt"):
        (stream.inbox / name).write_text("a a\n")
        job = words.count_words_by_wall_clock(
            spark, *stream.locations, window, plain_text=True
        )
        job.catch_up()
    assert read_output_lines(stream.output, words.PRINTED_COUNTS) == ["(a,2)"]
    job.finish()
    assert read_output_lines(stream.output, words.PRINTED_COUNTS) == ["(a,2)"] * 2


def test_strict_ingest_fails_on_malformed_message(spark, tmp_path):
    stream = StreamFixture(tmp_path, "topic_messages")
    build_job = partial(ingest.ingest_messages, spark, strict=True)
    job = stream.run(build_job, [(0, 3, at(0), None, b"a,1")])
    with pytest.raises(Exception, match="missing_value in partition 3 at 2"):
        stream.run(build_job, [(1, 3, at(0), None, b"b,2"), (2, 3, at(0), None, b"c")])
    assert_rows(job.output.read(ingest.VALUES), [("a", 1)])


def make_tap_actions(*seconds, first_id=0):
    indexed_seconds = enumerate(seconds, first_id)
    return [
        (action_id, at(second), None, "u", "ip", None, "tap")
        for action_id, second in indexed_seconds
    ]


def test_counters_expire_exactly_across_batches(spark, tmp_path):
    stream = StreamFixture(tmp_path, "user_actions")
    batches = (
        make_tap_actions(0, 1800),
        make_tap_actions(1800, first_id=2),
        make_tap_actions(3600, first_id=3),
        make_tap_actions(7200, first_id=4),
    )
    build_job = partial(
        actions.alert_on_frequency, spark, threshold=1, severe_threshold=3
    )
    job = stream.run(build_job, *batches)
    expected = [(n, count, count == 3) for n, count in enumerate([1, 2, 3, 3, 1])]
    alerts_df = job.output.read(actions.ALERTS)
    assert_rows(alerts_df.select("action_id", "period_count", "severe"), expected)
    assert_rows(read_state(spark, stream, "balances"), [("u:ip:tap:", 1)])


def test_counts_survive_restart_with_changed_rules(spark, tmp_path):
    user_rule = (2, "user_actions", "event_count('1','hour',fields('userid')) >= 2")
    ip_rule = (1, "user_actions", "event_count('1','day',fields('ip')) >= 1")
    stream = StreamFixture(tmp_path, "user_actions")
    for batch_index, rule_records in enumerate([[user_rule], [ip_rule, user_rule]]):
        rules_df = from_records(spark, rule_records, SCHEMAS["rule_texts"])
        build_job = partial(actions.alert_by_rules, spark, rules=rules_df)
        job = stream.run(build_job, make_tap_actions(batch_index, first_id=batch_index))
    assert_rows(
        job.output.read(actions.RULE_ALERTS), [(1, 1, "ip:", 1), (2, 1, "u:", 2)]
    )


def test_bucketed_counters_keep_bounded_state_per_key(spark, tmp_path):
    stream = StreamFixture(tmp_path, "user_actions")
    batches = make_tap_actions(*range(3000)), make_tap_actions(
        *range(3000, 5000), first_id=3000
    )
    stream.run(partial(actions.alert_on_frequency, spark, granularity=MINUTE), *batches)
    assert read_state(spark, stream, "expiries").count() <= 61


def test_out_of_order_trades_are_matched_timed_out_or_marked_late(spark, tmp_path):
    def make_trade(event_id, trade_type, second):
        return event_id, 1, trade_type, None, at(second)

    stream = StreamFixture(tmp_path, "trade_events")
    job = stream.run(
        partial(trades.decide_sells, spark),
        [make_trade(1, "sell", 0), make_trade(2, "buy", 5), make_trade(3, "amend", 9)],
        [
            make_trade(4, "sell", 4),
            make_trade(5, "buy", 3.999),
            make_trade(6, "sell", 20),
        ],
    )
    assert_rows(job.output.read(trades.MATCHED_SELLS), [(1, 4, "matched", 2, at(5))])
    assert_rows(job.output.read(trades.LATE_TRADES), [make_trade(5, "buy", 3.999)])
    timeouts = [(1, 1, "timeout", None, at(5)), (1, 6, "timeout", None, at(25))]
    assert_rows(job.output.read(trades.TIMED_OUT_SELLS), timeouts[:1])
    job.finish()
    assert_rows(job.output.read(trades.TIMED_OUT_SELLS), timeouts)


def make_rules_table(spark, *rules):
    return from_records(spark, [(*rule, None, at(0)) for rule in rules], RULES.columns)


def signals(first_id, names, value):
    return [
        (first_id + n, 1, name, value, first_id + n) for n, name in enumerate(names)
    ]


def test_partial_matches_are_retained_until_timeout(spark, tmp_path):
    stream = StreamFixture(tmp_path, "signal_events")
    rules_df = make_rules_table(spark, (1, "a", 1), (2, "b", 2))
    build_job = partial(rule_streams.match_rules, spark, rules=rules_df)
    stream.run(
        build_job, signals(1, "ab", 1), signals(3, "ac", 3) + signals(5002, "d", 5)
    )
    assert read_output_lines(stream.output, rule_streams.PRINTED_MATCHES) == [
        "(a->a,2)"
    ]
    assert_rows(read_state(spark, stream, PARTIAL_MATCHES).select("rule_id"), [(1,)])


def test_rule_changes_apply_without_restart(spark, tmp_path):
    stream = StreamFixture(tmp_path, "signal_events")
    changelog = StreamFixture(tmp_path / "log", "pattern_rule_changes")
    created_at, changed_at = (datetime.fromtimestamp(ms / 1000, UTC) for ms in (0, 20))
    rules = [
        (rule_id, name, 0, None, created_at) for rule_id, name in enumerate("abc", 1)
    ]
    changes = [
        (1, False, "a", 0),
        (2, False, "b", 1),
        (3, True, None, None),
        (4, False, "d", 0),
    ]
    initial_rules_df = from_records(spark, rules, RULES.columns)
    job = rule_streams.match_live_rules(
        spark, *stream.locations, initial_rules_df, str(changelog.inbox)
    )
    query = job.start(timedelta(milliseconds=50))
    try:
        for first_id in 10, 20, 30:
            if first_id == 20:
                changelog.add(
                    *((n, n, changed_at, *fields, None) for n, *fields in changes)
                )
            stream.add(*signals(first_id, "abcd", 0))
            query.processAllAvailable()
    finally:
        query.stop()
    matches_df = job.output.read(rule_streams.MATCHES).select(
        "rule_id", "start_id", "end_id"
    )
    assert_rows(matches_df, [(1, 10, 20), (1, 20, 30), (2, 21, 31), (4, 23, 33)])


@pytest.mark.parametrize("deliveries", [4, 7])
def test_live_rule_matches_are_independent_of_batch_count(
    spark, awkward_dir, deliveries
):
    session = spark.newSession()
    session.conf.set(MIN_DELIVERIES_SETTING, deliveries)
    matches_df = rule_streams.rule_patterns_live_edits_stream(session, awkward_dir)
    assert_rows(
        matches_df, collect_tuples(run_sql(awkward_dir, RULE_MATCHES_UNDER_EDITS))
    )
