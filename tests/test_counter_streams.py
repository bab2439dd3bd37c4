"""Tests for counter streams: number of input scans and handling of nulls and duplicates."""

from functools import partial
from unittest.mock import patch

from rillwork.jobs.actions import streams as actions
from rillwork.jobs.actions.history import compile_compound_rule
from rillwork.operators.rules import RuleFunction
from rillwork.plans.timeline import Timeline
from tests.support import StreamFixture, assert_rows, at, crash

BUSY_NETWORK_RULE = "action_name = 'tap' AND event_count('1','minute',network(ip)) >= 2"

# Users and IP addresses are synthetic test data.
FIRST_BATCH = [
    (1, at(0), None, "u", "10.0.0.1", None, "tap"),
    (1, at(0), None, "u", "10.0.0.1", None, "tap"),
    (2, at(1), None, None, None, None, None),
    (3, at(30), None, "u", "10.0.0.1", None, "tap"),
]
SECOND_BATCH = [
    (3, at(30), None, "u", "10.0.0.1", None, "tap"),
    (4, at(40), None, "", "", None, "tap"),
    (5, at(50), None, "", None, None, None),
    (6, at(60), None, "u", "10.0.0.1", None, "tap"),
]


def make_busy_network_job(spark):
    return partial(
        actions.alert_by_compound_rule,
        spark,
        rule=BUSY_NETWORK_RULE,
        functions=[actions.NETWORK],
    )


def process_and_count_input_rows(job):
    """Process all available input and return the total source rows read across all scans."""
    query = job.start()
    try:
        query.processAllAvailable()
        return sum(progress.numInputRows for progress in query.recentProgress)
    finally:
        query.stop()


def get_persisted_rdd_ids(spark):
    return set(spark.sparkContext._jsc.getPersistentRDDs())


def test_compound_rule_scans_batch_only_for_position_and_keys(wary_spark, tmp_path):
    stream = StreamFixture(tmp_path, "user_actions")
    build_job = make_busy_network_job(wary_spark)
    initial_rdd_ids = get_persisted_rdd_ids(wary_spark)
    stream.run(build_job, FIRST_BATCH)
    stream.add(*SECOND_BATCH[1:])
    assert process_and_count_input_rows(build_job(*stream.locations)) == 2 * len(
        SECOND_BATCH[1:]
    )
    assert get_persisted_rdd_ids(wary_spark) <= initial_rdd_ids


def test_ledger_scans_do_not_repeat_balance_lookups(spark, tmp_path):
    with patch.object(Timeline, "of", wraps=Timeline.of) as timeline_spy:
        StreamFixture(tmp_path, "user_actions").run(
            make_busy_network_job(spark), FIRST_BATCH, SECOND_BATCH
        )
    entries = timeline_spy.call_args.args[0]
    assert {file.split("/")[-2] for file in entries.inputFiles()} == {"expiries"}


def test_compound_rule_selects_only_fields_used_by_condition(spark):
    is_known = RuleFunction("is_known", "name", "coalesce(name, PHONE) IS NOT NULL")
    count_condition = "event_count('1','hour',fields('ip')) > 1"
    assert compile_compound_rule(spark, count_condition, []).fields == []
    rule = compile_compound_rule(
        spark, f"{count_condition} AND is_known(UserId)", [is_known]
    )
    assert rule.fields == ["userid", "phone"]


def test_compound_rule_handles_nulls_and_duplicates_across_batches(
    wary_spark, tmp_path
):
    stream = StreamFixture(tmp_path, "user_actions")
    job = stream.run(
        make_busy_network_job(wary_spark), [], FIRST_BATCH, [], SECOND_BATCH
    )
    rule = compile_compound_rule(wary_spark, BUSY_NETWORK_RULE, [actions.NETWORK])
    alerts = job.output.read(actions.compound_alerts_table(rule))
    assert_rows(alerts, [(3, 2, "10.0.0"), (4, 2, ""), (6, 2, "10.0.0")])
    assert_rows(job.output.read(job.set_aside), SECOND_BATCH[:1])


def test_frequency_alerts_scan_each_batch_once(wary_spark, tmp_path):
    stream = StreamFixture(tmp_path, "user_actions")
    build_job = partial(actions.alert_on_frequency, wary_spark)
    for batch in FIRST_BATCH, SECOND_BATCH:
        stream.add(*batch)
        assert process_and_count_input_rows(build_job(*stream.locations)) == len(batch)


def test_frequency_alerts_handle_nulls_and_duplicates_after_crash(wary_spark, tmp_path):
    stream = StreamFixture(tmp_path, "user_actions")
    initial_rdd_ids = get_persisted_rdd_ids(wary_spark)
    build_job = partial(actions.alert_on_frequency, wary_spark, threshold=2)
    stream.run(build_job, FIRST_BATCH)
    stream.add(*SECOND_BATCH)
    crash(build_job(*stream.locations), after_commit=False)
    assert get_persisted_rdd_ids(wary_spark) <= initial_rdd_ids

    job = stream.run(build_job, [])
    alerts = job.output.read(actions.ALERTS).select(
        "action_id", "counter_key", "period_count"
    )
    assert_rows(
        alerts, [(3, "u:10.0.0.1:tap:", 2), (5, ":::", 2), (6, "u:10.0.0.1:tap:", 3)]
    )
    assert_rows(job.output.read(job.set_aside), [(at(30), 3, "u:10.0.0.1:tap:")])
