"""Test stored pattern matching against DuckDB self-joins on the original stage conditions."""

import random
from decimal import Decimal

import pytest

from rillwork.jobs.trades.patterns import TIME_ORDER
from rillwork.jobs.trades.stored_patterns import (
    match_pattern_table,
    stored_pattern_backtest,
    stored_pattern_matches,
)
from rillwork.operators.patterns import Compare, Outcome, sweeping
from rillwork.operators.patterns.stored import PatternTable
from rillwork.operators.patterns.sweeping import CHUNK_ROWS_SETTING
from rillwork.plans.timeline import Timeline
from rillwork.session import using_settings
from rillwork.sources.bounded import from_records, empty_dataframe
from rillwork.sources.tables import SCHEMAS, read_table
from tests.awkward_tables import write_tables
from tests.support import assert_rows, at, run_sql, collect_tuples

SELL_STAGE = ("sold", None, "trade_type = 'sell'")


def make_after_sell_pattern(condition, strict=False, within_ms=20_000):
    return ["account_id"], within_ms, [SELL_STAGE, ("outcome", strict, condition)]


def make_pattern_definitions(spark, *patterns):
    rows = [(pattern_id, *pattern) for pattern_id, pattern in enumerate(patterns)]
    return from_records(spark, rows, SCHEMAS["custom_patterns"])


def compile_patterns(patterns_df):
    trades_df = empty_dataframe(patterns_df.sparkSession, SCHEMAS["trade_events"])
    return PatternTable(patterns_df, trades_df, TIME_ORDER).patterns


def find_matches_with_sql(data_dir, pattern_id, key_fields, within_ms, stages):
    keys = ", ".join(key_fields or ["'all'"])
    first_stage = stages[0].name
    not_null = " AND ".join(
        f"{name} IS NOT NULL" for name in [*(key_fields or []), "event_time"]
    )
    elapsed_us = f"epoch_us(event_time) - epoch_us({first_stage}.event_time)"
    paths_sql = (
        f"SELECT k, n, e AS {first_stage} FROM e WHERE {stages[0].condition or 'true'}"
    )
    for name, strict, condition in stages[1:]:
        paths_sql = f"""
            SELECT path.* REPLACE (e.n AS n), e AS {name}
            FROM ({paths_sql}) path JOIN e ON e.k = path.k AND e.n {'=' if strict else '>='} path.n + 1
            WHERE ({(condition or 'true').replace(f'{name}.', 'e.')})
                AND {'true' if within_ms is None else f'{elapsed_us} < {1000 * within_ms}'}
            QUALIFY row_number() OVER (PARTITION BY {first_stage}.event_id ORDER BY e.n) = 1"""
    sql = f"""
        WITH e AS (
            SELECT *, row({keys})::varchar AS k,
                row_number() OVER (PARTITION BY k ORDER BY event_time, event_id) AS n
            FROM (SELECT DISTINCT * FROM trade_events WHERE {not_null}))
        SELECT [{', '.join(f'{stage.name}.event_id' for stage in stages)}] FROM ({paths_sql})"""
    return [
        (pattern_id, event_ids[0], stage_index, stage.name, event_ids[stage_index])
        for [event_ids] in collect_tuples(run_sql(data_dir, sql))
        for stage_index, stage in enumerate(stages)
    ]


def test_stored_patterns_match_sql_joins(spark, sample_dir):
    df = read_table(spark, sample_dir, "custom_patterns")
    valid_rows = df.where(df.pattern_id.isin(*compile_patterns(df).valid)).collect()
    expected = [
        event for row in valid_rows for event in find_matches_with_sql(sample_dir, *row)
    ]
    assert expected
    assert_rows(stored_pattern_matches(spark, sample_dir), expected)


def test_rewritten_conditions_match_sql_joins_on_hot_key(
    wary_spark, awkward_dir, tmp_path
):
    df = make_pattern_definitions(
        wary_spark,
        make_after_sell_pattern(
            "SOLD.price - Price + 1 >= 2.5 AND trade_type <> 'it''s sold.price'"
        ),
        make_after_sell_pattern(
            "(sold.price * 1.01 < 0.5 + outcome.price)", within_ms=None
        ),
        make_after_sell_pattern(
            "price < 99 OR price > sold.price AND trade_type = 'buy'", strict=True
        ),
    )
    trades_df = read_table(wary_spark, awkward_dir, "trade_events")
    expected = [
        event
        for row in df.collect()
        for event in find_matches_with_sql(awkward_dir, *row)
    ]
    assert {event[0] for event in expected} == {0, 1, 2}
    assert_rows(match_pattern_table(wary_spark, trades_df, df, str(tmp_path)), expected)


def test_patterns_with_same_keys_share_one_sort(spark, sample_dir, monkeypatch):
    patterns_df = read_table(spark, sample_dir, "custom_patterns")
    table = PatternTable(
        patterns_df, read_table(spark, sample_dir, "trade_events"), TIME_ORDER
    )
    sort_keys, build_timeline = [], Timeline.of

    def timeline_spy(events_df, keys, *args):
        sort_keys.append(tuple(keys))
        return build_timeline(events_df, keys, *args)

    monkeypatch.setattr(Timeline, "of", timeline_spy)
    assert not table.attempts().isEmpty()
    assert sorted(sort_keys) == sorted(
        {pattern.keys for pattern in table.patterns.valid.values()}
    )


def simulate_attempts(trades, within_ms, stages):
    """Yield each match attempt's outcome and event IDs. Trades are (id, type, price, second)."""
    for i, first in enumerate(trades):
        if not stages[0][2](first, []):
            continue
        in_window = (
            t for t in trades[i + 1 :] if 1000 * (t[3] - first[3]) < (within_ms or 1e9)
        )
        path, outcome = [first], "matched"
        for strict, _, predicate in stages[1:]:
            candidate = next(
                (t for t in in_window if strict or predicate(t, path)), None
            )
            if not (candidate and predicate(candidate, path)):
                outcome = "broken" if candidate else "timeout"
                break
            path.append(candidate)
        yield outcome, " ".join(str(trade[0]) for trade in path)


@pytest.mark.parametrize("session, stretch_rows", [("spark", 7), ("wary_spark", 1000)])
def test_outcomes_are_independent_of_chunk_boundaries(
    request, tmp_path, session, stretch_rows
):
    def is_cheaper(left, right):
        return None not in (left[2], right[2]) and left[2] < right[2]

    sell = "trade_type = 'sell'", lambda trade, path: trade[1] == "sell"
    higher = "price > s0.price", lambda trade, path: is_cheaper(path[0], trade)
    lower = "s1.price - price >= 0.005", lambda trade, path: is_cheaper(trade, path[1])
    between = f"{higher[0]} AND {lower[0]}", lambda *args: higher[1](*args) and lower[
        1
    ](*args)
    equal = "price = s0.price", lambda trade, path: trade[2] and trade[2] == path[0][2]
    patterns = [
        (None, [(False, *sell), (True, *sell), (False, *lower), (True, *sell)]),
        (20_000, [(False, *sell), (False, *higher), (False, *between)]),
        (4_000, [(False, *sell), (True, *higher), (False, *sell), (True, *lower)]),
        (3_000, [(False, *sell), (False, *equal)]),
    ]
    rng = random.Random(0)
    trade_types = ["sell", "sell", "buy", None]
    prices = [None, *range(1, 12)]
    trades = [
        (n, rng.choice(trade_types), rng.choice(prices), rng.randrange(200))
        for n in range(500)
    ]
    trades.sort(key=lambda trade: (trade[3], trade[0]))
    by_account = [
        [t for t in trades if min(t[0] % 10, 2) == account_id]
        for account_id in range(3)
    ]
    tables = {
        "trade_events": [
            (n, account_id, trade_type, price and Decimal(price), at(second))
            for account_id, account_trades in enumerate(by_account)
            for n, trade_type, price, second in account_trades + account_trades[::9]
        ],
        "custom_patterns": [
            (
                i,
                ["account_id"],
                within_ms,
                [(f"s{n}", *s[:2]) for n, s in enumerate(stages)],
            )
            for i, (within_ms, stages) in enumerate(patterns)
        ],
    }
    expected = [
        (i, *attempt)
        for i, pattern in enumerate(patterns)
        for account_trades in by_account
        for attempt in simulate_attempts(account_trades, *pattern)
    ]

    spark = request.getfixturevalue(session)
    data_dir = write_tables(tmp_path, tables)
    events_df, patterns_df = (read_table(spark, data_dir, name) for name in tables)
    with using_settings(spark, {CHUNK_ROWS_SETTING: str(stretch_rows)}):
        attempts_df = PatternTable(patterns_df, events_df, TIME_ORDER).attempts()
    event_ids_expr = "array_join(CAST(events.event_id AS array<string>), ' ')"
    assert_rows(
        attempts_df.selectExpr("pattern_id", "outcome", event_ids_expr), expected
    )


@pytest.mark.parametrize(
    "condition, comparison",
    [
        ("trade_type = 'buy' AND price < sold.price", "<"),
        ("sold.price * 2 <= price", ">="),
        ("sold.price - price >= 0.05", "<="),
        ("1 > sold.price - price", ">"),
        ("price + 1 > sold.price", ">"),
        ("sold.price * -price > 1", None),
        ("2 * price > sold.price", None),
        ("price + price > sold.price", None),
        ("NOT price > sold.price", None),
        ("price = sold.price", None),
        ("trade_type > sold.trade_type", None),
    ],
)
def test_rewrites_only_additive_single_column_inequalities(
    spark, condition, comparison
):
    stored = compile_patterns(
        make_pattern_definitions(spark, make_after_sell_pattern(condition))
    ).valid[0]
    predicate = stored.pattern.stages[1].given
    assert (
        predicate.comparison if isinstance(predicate, Compare) else None
    ) == comparison


@pytest.mark.parametrize(
    "pattern, problem",
    [
        ((None, None, None), "no stages"),
        ((["desk"], None, [SELL_STAGE]), "grouped by desk"),
        (([None], None, [SELL_STAGE]), "grouped by None"),
        (([], -1, [SELL_STAGE]), "time bound"),
        (([], None, [SELL_STAGE, None]), "name of its own"),
        (([], None, [SELL_STAGE, ("SOLD", True, None)]), "name of its own"),
        (
            ([], None, [("a", None, "price > b.price"), ("b", None, None)]),
            "not an earlier stage",
        ),
        (make_after_sell_pattern("sold.volume > 1"), "unknown name"),
        (make_after_sell_pattern("price <"), "not well formed"),
        (make_after_sell_pattern("price + 1"), "not a condition"),
        (make_after_sell_pattern("price > sold.trade_type"), "string is used as"),
    ],
)
def test_invalid_pattern_is_rejected_with_reason(spark, pattern, problem):
    patterns = compile_patterns(
        make_pattern_definitions(spark, pattern, make_after_sell_pattern(None))
    )
    assert list(patterns.valid) == [1] and problem in patterns.invalid[0].problem


def test_backtest_counts_attempts_by_outcome(spark, tmp_path):
    trade_types = ["sell", "buy", "sell", "cancel", "sell"]
    patterns = [
        (1, *make_after_sell_pattern("trade_type = 'buy'", strict=True)),
        (2, [], None, [("never", None, "price < 0")]),
        (3, [], None, []),
    ]
    trades = [
        (n, 7, trade_type, None, at(n)) for n, trade_type in enumerate(trade_types)
    ]
    data_dir = write_tables(
        tmp_path, {"trade_events": trades * 2, "custom_patterns": patterns}
    )
    zeros = (0, 0, 0, 0)
    expected = [
        (1, None, 3, 1, 1, 1),
        (2, None, *zeros),
        (3, "there are no stages", *zeros),
    ]
    assert_rows(stored_pattern_backtest(spark, data_dir), expected)


def test_backtest_job_count_does_not_grow_with_pattern_length(spark, tmp_path_factory):
    trades = [(n, 7, "sell", Decimal(n), at(n)) for n in range(9)]
    sc, job_counts = spark.sparkContext, []
    for length in 2, 6:
        rising_stages = [
            (f"s{n}", False, f"price > s{n - 1}.price") for n in range(1, length)
        ]
        patterns = [(1, ["account_id"], None, [("s0", False, None), *rising_stages])]
        tmp_dir = tmp_path_factory.mktemp("rises")
        data_dir = write_tables(
            tmp_dir, {"trade_events": trades, "custom_patterns": patterns}
        )
        sc.setLocalProperty("spark.jobGroup.id", data_dir)
        try:
            counts = collect_tuples(stored_pattern_backtest(spark, data_dir))
        finally:
            sc.setLocalProperty("spark.jobGroup.id", None)
        assert counts == [(1, None, 9, 10 - length, length - 1, 0)]
        job_counts.append(len(sc.statusTracker().getJobIdsForGroup(data_dir)))
    assert 0 < job_counts[1] <= job_counts[0]


def test_backtest_does_not_materialize_every_attempt(spark, tmp_path, monkeypatch):
    trades = [(n, 7, "sell", Decimal(n // 2), at(n)) for n in range(1000)]
    patterns = [
        (1, *make_after_sell_pattern("price = sold.price", strict=True)),
        (2, *make_after_sell_pattern("price - 1 >= sold.price", strict=True)),
        (3, *make_after_sell_pattern("price > sold.price")),
    ]
    data_dir = write_tables(
        tmp_path, {"trade_events": trades, "custom_patterns": patterns}
    )
    tables = []
    materialize = sweeping.materialize_as_table

    def materialize_spy(df):
        tables.append(materialize(df))
        return tables[-1]

    monkeypatch.setattr(sweeping, "materialize_as_table", materialize_spy)
    outcome_counts = {1: (500, 1, 499), 2: (499, 1, 500), 3: (998, 2, 0)}
    expected = [
        (pattern_id, None, 1000, *counts)
        for pattern_id, counts in outcome_counts.items()
    ]
    assert_rows(stored_pattern_backtest(spark, data_dir), expected)
    assert 0 < sum(table.count() for table in tables) <= 3 * len(patterns)


@pytest.mark.parametrize(
    "desk",
    [
        "id % 2",
        "if(id % 2 = 0, 1.5D, if(id < 3, -0D, 0D))",
        "collate(substring('abABab', id + 1, 1), 'UTF8_LCASE')",
    ],
)
def test_groups_and_deduplicates_across_batches_and_lists_only_requested_events(
    spark, desk
):
    df = spark.range(6).selectExpr(
        f"{desk} AS desk", "id AS event_id", "id div 4 AS size"
    )
    stages = [("one", None, None), ("twin", True, "size = one.size")]
    table = PatternTable(
        make_pattern_definitions(spark, (["desk"], None, stages)),
        df.union(df),
        ["event_id"],
    )
    with using_settings(spark, {"spark.sql.execution.arrow.maxBytesPerBatch": "1"}):
        attempts_df = table.attempts(events_of=[Outcome.MATCHED])
    expected = [("matched", "[0, 2]"), ("matched", "[1, 3]")]
    expected += [("broken", None), ("timeout", None)] * 2
    assert_rows(attempts_df.selectExpr("outcome", "string(events.event_id)"), expected)


@pytest.mark.parametrize("query", [stored_pattern_matches, stored_pattern_backtest])
def test_returns_empty_result_without_patterns(spark, empty_dir, query):
    assert query(spark, empty_dir).isEmpty()
