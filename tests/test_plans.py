"""Tests for physical plan properties that affect performance at scale."""

import pytest

from rillwork.jobs.actions.history import (
    action_trailing_counts,
    alert_episodes,
    frequency_rule_set_alerts,
)
from rillwork.jobs.payments.discounts import discount_with_frequency_guard
from rillwork.jobs.readings.history import count_window_mean_backfill
from rillwork.jobs.signals.rule_history import rule_patterns_by_source
from rillwork.jobs.signals.timing import late_signals
from rillwork.jobs.trades import matches
from rillwork.jobs.words.reports import window_top_words, word_filter_union
from tests.support import at, write_parquet

KEYED_QUERIES = [
    action_trailing_counts,
    alert_episodes,
    count_window_mean_backfill,
    discount_with_frequency_guard,
    rule_patterns_by_source,
    matches.sell_then_first_buy,
    matches.sell_then_buy_within,
    matches.sell_sell_buy_composed,
]


@pytest.fixture
def plan_of(capsys):
    def explain(df):
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


@pytest.mark.parametrize("query", KEYED_QUERIES)
def test_shuffles_once_without_hot_keys(spark, sample_dir, plan_of, query):
    assert plan_of(query(spark, sample_dir)).count(") Exchange") == 1


@pytest.mark.parametrize(
    "query", [*KEYED_QUERIES, late_signals, matches.unkeyed_sell_then_buy]
)
def test_hot_keys_are_sliced_in_jvm(wary_spark, awkward_dir, plan_of, query):
    plan = plan_of(query(wary_spark, awkward_dir))
    assert "_slice" in plan
    for forbidden in ("SinglePartition", "Cartesian", "NestedLoop", "Python", "Arrow"):
        assert forbidden not in plan


def test_predicate_pushdown_and_column_pruning(spark, sample_dir, plan_of):
    assert "StringStartsWith(word,F)" in plan_of(word_filter_union(spark, sample_dir))
    timeouts_plan = plan_of(matches.sell_timeouts(spark, sample_dir))
    assert "EqualTo(trade_type,sell)" in timeouts_plan and "price" not in timeouts_plan
    assert "phone" not in plan_of(discount_with_frequency_guard(spark, sample_dir))


def test_top_words_applies_partial_limit_before_shuffle(spark, sample_dir, plan_of):
    assert "row_number(), 3, Partial" in plan_of(window_top_words(spark, sample_dir))


def test_rule_set_uses_one_shuffle_and_no_range_frames(spark, sample_dir, plan_of):
    plan = plan_of(frequency_rule_set_alerts(spark, sample_dir))
    assert "RangeFrame" not in plan and plan.count(") Exchange") == 1


def test_rule_set_shuffles_each_action_once_per_event_count(spark, tmp_path):
    # User IDs and IP addresses are synthetic.
    actions = [(n, at(n), None, f"u{n % 5}", "here", None, "tap") for n in range(50)]
    rule_rows = [
        (1, "user_actions", "event_count('10','second',fields('userid')) >= 2"),
        (2, "user_actions", "event_count('1','minute',fields('ip')) >= 50"),
    ]
    write_parquet(tmp_path / "user_actions.parquet", "user_actions", actions)
    write_parquet(tmp_path / "rule_texts.parquet", "rule_texts", rule_rows)
    alerts_df = frequency_rule_set_alerts(spark, str(tmp_path))
    assert len(alerts_df.collect()) == 45 + 1

    final_plan = alerts_df._jdf.queryExecution().executedPlan().executedPlan().plan()
    shuffle = final_plan.collectLeaves().head().shuffle()
    assert shuffle.metrics().apply("shuffleRecordsWritten").value() == len(
        actions
    ) * len(rule_rows)
    assert "coalesced" not in final_plan.toString()
