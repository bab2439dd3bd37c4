"""Tests for counters, count windows, keyed state logic, loops and chains against known results."""

import random

import pytest
from pyspark.sql import functions as F

from rillwork.functions.numbers import MAX_LONG
from rillwork.functions.times import HOUR, SECOND
from rillwork.jobs.readings.countdown import COUNTDOWN, run_loop
from rillwork.jobs.readings.streams import sum_and_reset
from rillwork.operators import keyed_state
from rillwork.operators.chains import resolve_chains
from rillwork.operators.counters import Counter
from rillwork.operators.keyed_state import StateLogic, fold_by_key
from rillwork.operators.lateness import with_lateness
from rillwork.operators.loops import Loop
from rillwork.operators.windows import count_windows, running_totals, window_means
from rillwork.session import using_settings
from rillwork.sources.bounded import from_records, sequence
from tests.awkward_tables import with_duplicates
from tests.support import assert_rows, at

COUNTER = Counter(["key"], "time", "id")


def test_trailing_and_fixed_hour_windows_count_ties_in_order(spark):
    records = [(1, at(seconds)) for seconds in (0, 1800, 1800, 3600, 7200)]
    events = from_records(spark, records, "key int, time timestamp", "id")
    trailing = COUNTER.trailing_counts(events, n=HOUR).select("id", "n")
    assert_rows(trailing, enumerate([1, 2, 3, 3, 1], 1))
    fixed = COUNTER.fixed_counts(events, HOUR).select("id", "period_count")
    assert_rows(fixed, enumerate([1, 2, 3, 1, 1], 1))


def test_trailing_counts_with_skewed_keys_match_brute_force(wary_spark):
    rng = random.Random(6)
    keys = [0] * 20 + [None, *range(20)]
    events = [(rng.choice(keys), at(rng.randrange(90)), i) for i in range(700)]
    df = from_records(
        wary_spark, with_duplicates(rng, events), "key int, time timestamp, id int"
    )

    def count_in_window(event, period):
        return sum(
            e[0] == event[0] and e <= event and event[1] - e[1] < period for e in events
        )

    expected = [
        (*event, count_in_window(event, SECOND), count_in_window(event, 30 * SECOND))
        for event in events
    ]
    assert_rows(COUNTER.trailing_counts(df, short=SECOND, long=30 * SECOND), expected)


@pytest.mark.parametrize("session", ["spark", "wary_spark"])
def test_trailing_counts_with_per_key_periods_match_brute_force(request, session):
    rng = random.Random(7)
    keys = rng.choices([0] * 20 + [None, *range(20)], k=700)
    events = [
        (key, at(rng.randrange(90)), i, (key or 0) + 1) for i, key in enumerate(keys)
    ]
    schema = "key int, time timestamp, id int, seconds long"
    df = from_records(
        request.getfixturevalue(session), with_duplicates(rng, events), schema
    )

    def count_in_window(event, factor):
        period = factor * event[3] * SECOND
        return sum(
            e[0] == event[0] and e <= event and event[1] - e[1] < period for e in events
        )

    periods = {"short": "seconds * 1000000", "long": "seconds * 3000000"}
    expected = [
        (*event, count_in_window(event, 1), count_in_window(event, 3))
        for event in events
    ]
    assert_rows(COUNTER.trailing_counts(df, **periods), expected)
    assert_rows(COUNTER.trailing_counts(df.where("id < 0"), **periods), [])


def compute_pair_means(spark, values):
    df = from_records(
        spark, [(1, value) for value in values], "key int, value long", "id"
    )
    return window_means(count_windows(df, ["key"], "id", "value", [2])).select("mean")


def test_count_window_means_truncate_and_wait_for_full_windows(spark):
    assert_rows(compute_pair_means(spark, [3, 5, 7, 4, -7, -4, 2]), [(4,), (5,), (-5,)])


def test_only_emitted_sums_raise_on_overflow(spark):
    assert_rows(
        compute_pair_means(spark, [MAX_LONG, -1, MAX_LONG, -1, MAX_LONG]),
        [(MAX_LONG // 2,)] * 2,
    )
    with pytest.raises(Exception, match="overflow"):
        compute_pair_means(spark, [MAX_LONG, 1]).collect()
    df = from_records(spark, [(1, MAX_LONG), (1, 1)], "key int, value long", "id")
    with pytest.raises(Exception, match="overflow"):
        running_totals(df, ["key"], "id", "value").collect()


def test_tied_and_null_event_times_are_not_late(spark):
    df = from_records(spark, [None, 5, 5, None, 3, 9, -MAX_LONG], "time long", "id")
    lateness = with_lateness(df, "id", "time").select("id", "late_by")
    assert_rows(lateness, enumerate([0, 0, 0, 0, 2, 0, MAX_LONG], 1))


def test_history_dependent_state_is_exact_when_hot_key_is_split(wary_spark):
    def update(state, index, letter):
        if state[0] != index:
            raise ValueError("this happens only after a wrong guess")
        word = (state[1] + (letter or "?"))[-3:]
        return (index + 1, word), [(index, word)] * (index % 3)

    logic = StateLogic(
        update, ["n", "letter"], (0, ""), "n int, word string", "n int, word string"
    )
    hot_key_records = [(None, n, [None, *"abcdef"][n % 7]) for n in range(80)]
    other_records = [(key, 0, "z") for key in range(160)]
    df = from_records(
        wary_spark, hot_key_records + other_records, "key int, n int, letter string"
    )
    folded = fold_by_key(df, ["key"], ["n"], logic)

    state, expected = logic.default, []
    for key, *inputs in hot_key_records:
        state, emitted = update(state, *inputs)
        expected += [(key, *row) for row in emitted]
    assert_rows(folded.outputs, expected)
    expected_states = [(None, *state), *((key, 1, "z") for key, *_ in other_records)]
    assert_rows(folded.states.select("key", "state.*"), expected_states)


@pytest.mark.parametrize("partitions", ["8", "200"])
def test_hot_key_with_large_negative_sum_converges_in_few_passes(
    wary_spark, monkeypatch, partitions
):
    rng = random.Random(8)
    values = [rng.randrange(-300, 1000) for _ in range(20_000)]
    values[0], values[15_000] = -(9 * 10**9), 9 * 10**9
    expected, count, total = [], 0, 0
    for reading_id, value in enumerate(values, 1):
        count, total = count + 1, total + value
        if total >= 1000:
            expected.append((7, reading_id, count, total))
            count = total = 0

    fold_calls, original_fold = [], keyed_state._fold
    monkeypatch.setattr(
        keyed_state, "_fold", lambda *args: fold_calls.append(1) or original_fold(*args)
    )
    df = from_records(
        wary_spark, [(7, v) for v in values], "key int, reading long", "reading_id"
    )
    with using_settings(wary_spark, {"spark.sql.shuffle.partitions": partitions}):
        assert_rows(
            fold_by_key(df, ["key"], ["reading_id"], sum_and_reset()).outputs, expected
        )
    assert len(fold_calls) <= 7


@pytest.mark.parametrize("values", [[5, MAX_LONG], [1000, -MAX_LONG, -2]])
def test_sum_and_reset_raises_on_overflow(values):
    with pytest.raises(OverflowError):
        sum_and_reset().advance(None, list(range(len(values))), values)
    assert sum_and_reset().advance(None, [1, 2], [MAX_LONG] * 2)[1][1] == (
        2,
        1,
        MAX_LONG,
    )


def test_key_retains_state_when_last_record_is_on_split_boundary(wary_spark):
    count_logic = StateLogic(
        lambda state, _: ((state[0] + 1,), []), ["id"], (0,), "n int", "n int"
    )
    df = wary_spark.range(64).selectExpr("id div 16 AS key", "id")
    states = fold_by_key(df, ["key"], ["id"], count_logic).states
    assert_rows(states.select("key", "state.n"), [(key, 16) for key in range(4)])


def test_non_speculative_state_logic_error_fails_job(wary_spark):
    logic = StateLogic(
        lambda _, n: ((1 // (n - 5),), []), ["id"], (0,), "n long", "n long"
    )
    with pytest.raises(Exception, match="ZeroDivisionError"):
        fold_by_key(
            wary_spark.range(50).selectExpr("1 AS key", "id"), ["key"], ["id"], logic
        )


def test_countdown_decrements_before_checking_condition(spark):
    result = COUNTDOWN.run(sequence(spark, 0, 1000), "value")
    summary = result.groupBy("final_value", "finished").agg(
        F.count("*"), F.sum("passes")
    )
    assert_rows(summary, [(-1, True, 1, 1), (0, True, 1000, 500_500)])


def test_unfinished_loop_rows_are_written_to_separate_partition(wary_spark, tmp_path):
    seeds = [3, 3, 1001, None]
    result = run_loop(
        from_records(wary_spark, seeds, "seed long"), str(tmp_path / "out")
    )
    assert_rows(
        result, [*[(3, 3, 0, True)] * 2, (1001, 1000, 1, False), (None, 1, None, True)]
    )
    partition_dirs = {path.name for path in (tmp_path / "out").glob("f*")}
    assert partition_dirs == {"finished=true", "finished=false"}
    with pytest.raises(Exception, match="overflow"):
        COUNTDOWN.run(
            from_records(wary_spark, [-MAX_LONG - 1], "seed long"), "seed"
        ).collect()


@pytest.mark.parametrize("limit, ending", [(1, (82, 1, False)), (200, (1, 111, True))])
def test_loop_supports_custom_step_and_exits_on_null(spark, limit, ending):
    collatz = Loop(
        lambda n: F.when(n % 2 == 0, n / 2).otherwise(3 * n + 1),
        lambda n: n != 1,
        limit,
    )
    result = collatz.run(from_records(spark, [27, None], "seed long"), "seed")
    assert_rows(result, [(27, *ending), (None, None, 1, True)])


def test_resolves_chains_across_partitions(wary_spark):
    rng = random.Random(7)
    links = {
        n: n + rng.randrange(1, 4) if n < 296 and n != 150 else None for n in range(300)
    }
    df = from_records(wary_spark, links.items(), "id int, link int").repartition(
        4, "id"
    )

    def find_chain_end(n, hops=0):
        return (n, hops) if links[n] is None else find_chain_end(links[n], hops + 1)

    expected = [(n, link, *find_chain_end(n)) for n, link in links.items()]
    assert_rows(resolve_chains(df, "id", "link", F.col("id")), expected)
