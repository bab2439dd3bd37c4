"""Tests for approximate results against error bounds and ML models against simple baselines."""

import math
from bisect import bisect_left, bisect_right
from collections import Counter
from itertools import pairwise

import pandas as pd
import pytest

from rillwork.jobs.actions import sql as action_sql
from rillwork.jobs.actions.keys import approx_active_keys
from rillwork.jobs.actions.streams import approx_frequency_alert_stream
from rillwork.jobs.payments import sql as payment_sql
from rillwork.jobs.payments.risk import learned_payment_risk
from rillwork.jobs.trades import sql as trade_sql
from rillwork.jobs.trades.monitoring import approx_match_delay_quantiles
from rillwork.jobs.trades.prediction import learned_next_trade_type
from rillwork.jobs.words import sql as word_sql
from rillwork.jobs.words.reports import approx_frequent_words
from tests.awkward_tables import write_tables
from tests.support import assert_rows, at, run_sql, collect_tuples


@pytest.fixture(params=["typical", "awkward"])
def setup(request, spark, wary_spark, sample_dir, awkward_dir):
    return (
        (spark, sample_dir) if request.param == "typical" else (wary_spark, awkward_dir)
    )


def test_approx_alerts_are_bounded_by_60_and_61_minute_counts(setup):
    alerts = collect_tuples(approx_frequency_alert_stream(*setup))
    estimates = {(action_id, key): estimate for action_id, key, estimate in alerts}
    assert len(estimates) == len(alerts) > 0
    for action_id, key, lower, upper in collect_tuples(
        run_sql(setup[1], action_sql.HOUR_COUNT_BOUNDS)
    ):
        estimate = estimates.pop((action_id, key), None)
        assert lower < 100 if estimate is None else max(lower, 100) <= estimate <= upper
    assert not estimates


def test_frequent_words(setup):
    exact = collect_tuples(run_sql(setup[1], word_sql.DAILY_WORD_COUNTS))
    counts = {(day, word): n for day, word, n in exact}
    totals = Counter()
    for (day, _), n in counts.items():
        totals[day] += n
    reported = collect_tuples(approx_frequent_words(*setup))
    heavy_hitters = {(day, word) for day, word, n in exact if n >= totals[day] / 500}
    assert {row[:2] for row in reported} >= heavy_hitters
    for day, word, estimate, total in reported:
        assert total == totals[day]
        assert abs(estimate - counts[day, word]) <= total / 1000 <= counts[day, word]


def test_active_keys(setup):
    exact = {
        row[:3]: row[3]
        for row in collect_tuples(run_sql(setup[1], action_sql.ACTIVE_KEYS))
    }
    estimated = {row[:3]: row[3] for row in collect_tuples(approx_active_keys(*setup))}
    assert estimated == pytest.approx(exact, rel=0.05, abs=2)


def test_delay_percentiles(setup):
    daily_delays = dict(collect_tuples(run_sql(setup[1], trade_sql.DAILY_DELAYS)))
    rows = collect_tuples(approx_match_delay_quantiles(*setup))
    expected_keys = [(day, pct) for day in sorted(daily_delays) for pct in (50, 90, 99)]
    assert sorted(row[:2] for row in rows) == expected_keys
    for day, pct, match_count, delay in rows:
        assert match_count == len(daily_delays[day]) and delay in daily_delays[day]
        assert 100 * bisect_right(daily_delays[day], delay) / match_count >= pct - 0.5
        assert 100 * bisect_left(daily_delays[day], delay) / match_count <= pct + 0.5


def test_next_type_accuracy_is_comparable_to_most_frequent_transition_baseline(setup):
    events_sql = """
        SELECT DISTINCT account_id, event_time, event_id, trade_type FROM trade_events
        WHERE COLUMNS(* EXCLUDE price) IS NOT NULL ORDER BY ALL"""
    events = collect_tuples(run_sql(setup[1], events_sql))
    last_day = max(time.date() for _, time, _, _ in events)
    transitions = [
        (a[3], b[3], b[2], b[1].date()) for a, b in pairwise(events) if a[0] == b[0]
    ]
    train_counts = Counter(
        (prev, actual) for prev, actual, _, day in transitions if day < last_day
    )
    most_frequent_next = dict(pair for pair, _ in reversed(train_counts.most_common()))
    held_out = [transition for transition in transitions if transition[3] == last_day]

    rows = collect_tuples(learned_next_trade_type(*setup))
    assert sorted(row[:2] for row in rows) == sorted(
        (transition[2], transition[1]) for transition in held_out
    )
    baseline = sum(
        most_frequent_next.get(prev) == actual for prev, actual, _, _ in held_out
    )
    assert sum(
        actual == predicted for _, actual, predicted in rows
    ) >= baseline - 0.03 * len(rows)


def test_next_type_learns_from_previous_two_trades(spark, tmp_path):
    cycle = ["sell", "sell", "buy", "buy"]
    trades = [(n, 1, cycle[n % 4], None, at(n)) for n in range(7300)]
    predictions = learned_next_trade_type(
        spark, write_tables(tmp_path, {"trade_events": trades})
    )
    assert_rows(
        predictions, [(n, cycle[n % 4], cycle[n % 4]) for n in range(7200, 7300)]
    )


def area_under_roc(scores, labels):
    positives = labels.sum()
    rank_sum = scores.astype(float).rank()[labels].sum()
    return (rank_sum - positives * (positives + 1) / 2) / (positives * (~labels).sum())


def log_loss(probabilities, labels):
    return -sum(
        math.log(p if label else 1 - p) for p, label in zip(probabilities, labels)
    )


def test_risk_model_outperforms_single_features_on_held_out_day(spark, sample_dir):
    features_sql = f"""
        SELECT DISTINCT payment_id, recent_actions, coalesce(price, 0) AS price, disputed,
            paid_at::date = max(paid_at::date) OVER () AS held_out
        FROM payments JOIN ({payment_sql.GUARDED_DISCOUNTS}) USING (payment_id)"""
    payments = run_sql(sample_dir, features_sql).to_pandas()
    scores = learned_payment_risk(spark, sample_dir).toArrow().to_pandas()
    scored = payments[payments.held_out].merge(
        scores, on=["payment_id", "recent_actions"]
    )
    assert len(scored) == len(scores) == payments.held_out.sum()
    assert scored.risk.between(0, 1).all()

    scored = scored.dropna()
    labels = scored.disputed.astype(bool)
    baseline_aucs = [
        area_under_roc(scored[name], labels) for name in ("recent_actions", "price")
    ]
    assert area_under_roc(scored.risk, labels) > max(baseline_aucs)
    base_rate = pd.Series(
        payments[~payments.held_out].disputed.dropna().mean(), scored.index
    )
    assert log_loss(scored.risk, labels) < log_loss(base_rate, labels)


def test_models_handle_empty_training_data(spark, tmp_path):
    single_day_tables = {
        "payments": [(1, at(0), None, None, None, None, None, True)],
        "trade_events": [(1, 1, "sell", None, at(0)), (2, 1, "buy", None, at(1))],
    }
    data_dir = write_tables(tmp_path, single_day_tables)
    assert_rows(learned_payment_risk(spark, data_dir), [(1, 0, 0.5)])
    assert_rows(learned_next_trade_type(spark, data_dir), [(2, "buy", None)])
