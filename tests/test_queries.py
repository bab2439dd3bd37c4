"""Compare each exact-result query with its DuckDB SQL on typical, edge-case and empty tables."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from rillwork.cli import queries
from rillwork.jobs.actions import sql as action_sql
from rillwork.jobs.books import sql as book_sql
from rillwork.jobs.events import sql as event_sql
from rillwork.jobs.messages import sql as message_sql
from rillwork.jobs.payments import sql as payment_sql
from rillwork.jobs.readings import sql as reading_sql
from rillwork.jobs.signals import sql as signal_sql
from rillwork.jobs.trades import sql as trade_sql
from rillwork.jobs.words import sql as word_sql
from tests.support import assert_rows, run_sql, collect_tuples

REFERENCE_SQL = {
    "message_parse_verdicts": message_sql.MESSAGE_VERDICTS,
    "message_ingest_stream": message_sql.VALID_DELIVERIES,
    "message_ingest_fail_fast": message_sql.PARTITION_STOPS,
    "message_latest_upsert_stream": message_sql.LATEST_VALUES,
    "message_window_sums_stream": message_sql.WINDOW_SUMS,
    "message_delivery_reconciliation": message_sql.DELIVERY_RECONCILIATION,
    "message_offset_gaps": message_sql.OFFSET_GAPS,
    "message_rule_matches_stream": message_sql.RULE_MATCHES,
    "book_load_keep_first": book_sql.CATALOG_KEEPING_FIRST,
    "book_upsert_latest": book_sql.CATALOG_KEEPING_LATEST,
    "book_feed_rejects": book_sql.FEED_PROBLEMS,
    "book_ignored_changes": book_sql.IGNORED_CHANGES,
    "book_author_rows": book_sql.AUTHOR_ROWS,
    "window_word_count_stream": word_sql.WINDOW_WORD_COUNTS,
    "word_count_wall_clock_stream": word_sql.WORD_COUNTS,
    "line_tokens": word_sql.LINE_TOKENS,
    "window_top_words": word_sql.WINDOW_TOP_WORDS,
    "word_filter_union": word_sql.FILTERED_LEFT_AND_RIGHT,
    "word_tallies_merge": word_sql.MERGED_TALLIES,
    "reading_increment_stream": reading_sql.INCREMENTED,
    "count_window_mean_stream": reading_sql.PAIR_MEANS,
    "count_window_handover_stream": reading_sql.PAIR_MEANS_AFTER_HANDOVER,
    "keyed_running_sum_stream": reading_sql.RUNNING_SUMS,
    "keyed_sum_and_reset_stream": reading_sql.SUMS_AT_RESET,
    "reading_split_by_sign": reading_sql.SIGN_BRANCHES,
    "count_window_mean_backfill": reading_sql.COUNT_WINDOW_MEANS,
    "keyed_sum_and_reset_backfill": reading_sql.SUMS_AT_RESET,
    "countdown_pass_profile": reading_sql.COUNTDOWN_PASS_PROFILE,
    "signal_event_times": signal_sql.EVENT_TIMES,
    "signal_window_sums_stream": signal_sql.WINDOW_SUMS,
    "late_signals": signal_sql.LATE_SIGNALS,
    "rule_patterns_by_source": signal_sql.RULE_MATCHES_BY_SOURCE,
    "rule_pattern_backtest": signal_sql.RULE_BACKTEST,
    "rule_pattern_match_stream": signal_sql.ON_TIME_RULE_MATCHES,
    "rule_patterns_reload_stream": signal_sql.RULE_MATCHES_SINCE_CREATION,
    "signal_match_chains": signal_sql.MATCH_CHAINS,
    "trade_patterns_by_type": trade_sql.MATCHED_EVENTS_BY_TYPE,
    "sell_then_next_buy": trade_sql.SELL_THEN_NEXT_BUY,
    "sell_then_first_buy": trade_sql.SELL_THEN_FIRST_BUY,
    "sell_then_buy_within": trade_sql.SELL_THEN_QUICK_BUY,
    "sell_then_cheaper_buy": trade_sql.SELL_THEN_CHEAPER_BUY,
    "sell_timeouts": trade_sql.SELL_TIMEOUTS,
    "sell_sell_buy_composed": trade_sql.SELL_SELL_BUY,
    "unkeyed_sell_then_buy": trade_sql.MARKET_SELL_THEN_BUY,
    "custom_pattern_matches": trade_sql.CHURN_MATCHES,
    "account_patterns_stream": trade_sql.TAGGED_ACCOUNT_MATCHES,
    "round_trip_pattern_stream": trade_sql.ROUND_TRIPS,
    "custom_pattern_matches_stream": trade_sql.CHURN_MATCHES,
    "sell_matches_and_timeouts_stream": trade_sql.SELL_DECISIONS,
    "sell_outcomes_by_hour": trade_sql.SELL_OUTCOMES_BY_HOUR,
    "repeated_match_alerts": trade_sql.REPEATED_MATCH_ALERTS,
    "watermark_delay_losses": trade_sql.DELAY_LOSSES,
    "repeated_discount_loop_stream": payment_sql.REPEATED_DISCOUNTS,
    "discount_daily_totals": payment_sql.DAILY_TOTALS,
    "discount_with_frequency_guard": payment_sql.GUARDED_DISCOUNTS,
    "discount_rule_flags": payment_sql.DISCOUNT_FLAGS,
    "action_composite_keys": action_sql.COUNTER_KEYS,
    "action_custom_functions": action_sql.MASKED_IPV4_ACTIONS,
    "action_trailing_counts": action_sql.TRAILING_HOUR_COUNTS,
    "alert_episodes": action_sql.ALERT_EPISODES,
    "alert_threshold_backtest": action_sql.THRESHOLD_BACKTEST,
    "frequency_rule_set_alerts": action_sql.RULE_SET_ALERTS,
    "compound_rule_alerts": action_sql.BUSY_USER_OR_ADDRESS_ALERTS,
    "frequency_alert_stream": action_sql.FREQUENCY_ALERTS,
    "fixed_hour_alerts_stream": action_sql.FIXED_HOUR_ALERTS,
    "frequency_rule_set_alerts_stream": action_sql.RULE_SET_ALERTS,
    "learned_alert_thresholds": action_sql.LEARNED_THRESHOLDS,
    "compound_rule_alerts_stream": action_sql.BUSY_KEY_OR_NETWORK_LOGIN_ALERTS,
    "custom_pattern_timeouts_stream": trade_sql.SELL_SELL_BUY_DECISIONS,
    "message_partition_merge_stream": message_sql.MERGED_PARTITIONS,
    "event_purchase_funnel": event_sql.PURCHASE_FUNNEL,
    "rule_patterns_live_edits_stream": signal_sql.RULE_MATCHES_UNDER_EDITS,
}
QUERIES = {query.__name__: query for query in queries()}


@pytest.fixture(scope="module")
def setups(spark, wary_spark, sample_dir, awkward_dir, empty_dir):
    return {
        "typical": (spark, sample_dir),
        "awkward": (wary_spark, awkward_dir),
        "empty": (spark, empty_dir),
    }


@pytest.fixture(scope="module")
def results(request, setups):
    """Run the selected cases concurrently, since planning dominates runtime on small tables."""

    def run_query(name, tables):
        return QUERIES[name](*setups[tables]).toArrow()

    selected = [
        item for item in request.session.items if item.function is test_query_equals_sql
    ]
    cases = [
        (item.callspec.params["name"], item.callspec.params["tables"])
        for item in selected
    ]
    pool = ThreadPoolExecutor(6)
    yield {case: pool.submit(run_query, *case) for case in cases}
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", REFERENCE_SQL)
@pytest.mark.parametrize("tables", ["typical", "awkward", "empty"])
def test_query_equals_sql(results, setups, name, tables):
    result = results[name, tables].result()
    expected = run_sql(setups[tables][1], REFERENCE_SQL[name])
    assert result.column_names == expected.column_names
    assert result.schema.types == expected.schema.types
    assert expected.num_rows or tables == "empty"
    assert_rows(result, collect_tuples(expected))
