"""Batch and streaming pattern matching agree with a sequential reference implementation."""

import operator
import random
from datetime import timedelta

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from rillwork.functions.times import END_OF_TIME
from rillwork.operators.patterns import Compare, Matcher, Pattern
from rillwork.operators.search import COMPARISONS
from rillwork.operators.threshold_scan import first_below
from rillwork.plans.scratch import materialize
from rillwork.sources.bounded import from_records
from tests.awkward_tables import with_duplicates
from tests.support import assert_rows, collect_tuples

SCHEMA = "key int, time long, id int, kind string, value int"
KEY, TIME, ID, KIND, VALUE = range(5)

X, Y = "kind = 'x'", "kind = 'y'"
SHORT_TIMEOUT = timedelta(milliseconds=12)
SIMPLE_PATTERNS = {
    "single": Pattern.begin("a", X),
    "strict": Pattern.begin("a", X).next("b", Y),
    "any": Pattern.begin("b", Y).followed_by("a").within(SHORT_TIMEOUT),
    "rising": Pattern.begin("a")
    .next("b", given=Compare("value", ">", "a.value"))
    .within(SHORT_TIMEOUT),
    "long": Pattern.begin("a", X)
    .followed_by("b", X)
    .next("c", Y)
    .followed_by("d", X)
    .next("e"),
}
CONTEXTUAL_PATTERNS = {
    "dip": Pattern.begin("a", X)
    .followed_by("b", Y, Compare("value", "<", "a.value"))
    .next("c", X)
    .within(4 * SHORT_TIMEOUT),
    "echo": Pattern.begin("a", X)
    .followed_by("b", given="b.value = a.value")
    .within(20 * SHORT_TIMEOUT),
}


def make_events(seed, count=500):
    rng = random.Random(seed)
    keys = [1] * 8 + [2, None]
    kinds = [*"xxyy", None]
    values = [None, *range(40)]
    return [
        (rng.choice(keys), i // 3 * 2, i, rng.choice(kinds), rng.choice(values))
        for i in range(count)
    ]


def fits(stage, event, matched_events):
    """Return whether an event matches a stage. Supports only the conditions used in these tests."""
    if stage.where and stage.where != f"kind = '{event[KIND]}'":
        return False
    if stage.given is None:
        return True
    is_comparison = isinstance(stage.given, Compare)
    compare = COMPARISONS[stage.given.comparison] if is_comparison else operator.eq
    values = event[VALUE], matched_events["a"][VALUE]
    return None not in values and compare(*values)


def simulate_attempt(pattern, start_event, later_events):
    """Simulate one match attempt over subsequent events with the same key."""
    matched_events = {pattern.names[0]: start_event}
    for event in later_events:
        if len(matched_events) == len(pattern.stages):
            break
        stage = pattern.stages[len(matched_events)]
        if (
            pattern.bound
            and timedelta(milliseconds=event[TIME] - start_event[TIME]) >= pattern.bound
        ):
            break
        if fits(stage, event, matched_events):
            matched_events[stage.name] = event
        elif stage.strict:
            return "broken", matched_events
    if len(matched_events) == len(pattern.stages):
        return "matched", matched_events
    return "timeout", matched_events


def simulate_all_attempts(matcher, events):
    for name, pattern in matcher.patterns.items():
        for n, start_event in enumerate(events):
            if fits(pattern.stages[0], start_event, {}):
                later_events = [
                    e
                    for e in events[n + 1 :]
                    if not matcher.keys or e[KEY] == start_event[KEY]
                ]
                outcome, matched_events = simulate_attempt(
                    pattern, start_event, later_events
                )
                ids = {stage: event[ID] for stage, event in matched_events.items()}
                yield name, outcome, *map(ids.get, matcher.stage_names)


def summarize_attempts(matcher, attempts):
    id_columns = [F.col(f"{stage}.id").alias(stage) for stage in matcher.stage_names]
    return attempts.select("pattern", "outcome", *id_columns)


@pytest.mark.parametrize(
    "patterns", [SIMPLE_PATTERNS, CONTEXTUAL_PATTERNS], ids=["plain", "contextual"]
)
@pytest.mark.parametrize(
    "session, keys", [("spark", ["key"]), ("wary_spark", ["key"]), ("spark", [])]
)
def test_attempts_match_reference_implementation(request, session, keys, patterns):
    events = make_events(3)
    matcher = Matcher(patterns, keys, ["time", "id"])
    events_with_duplicates = with_duplicates(random.Random(3), events)
    df = from_records(request.getfixturevalue(session), events_with_duplicates, SCHEMA)
    assert_rows(
        summarize_attempts(matcher, matcher.attempts(df)),
        simulate_all_attempts(matcher, events),
    )


def test_batch_boundaries_do_not_affect_outcomes(spark):
    events = make_events(4, 200)
    matcher = Matcher(SIMPLE_PATTERNS | CONTEXTUAL_PATTERNS, ["key"], ["time", "id"])
    results, pending = [], None
    for batch in (events[:100], events[100:102], events[102:]):
        watermark = END_OF_TIME if batch[-1] == events[-1] else batch[-1][TIME]
        attempts = materialize(
            matcher.advance(from_records(spark, batch, SCHEMA), pending, watermark)
        )
        pending = matcher.still_waiting(attempts)
        results = [row for row in results if row[1] != "waiting"]
        results += collect_tuples(summarize_attempts(matcher, attempts))
    assert sorted(results, key=str) == sorted(
        simulate_all_attempts(matcher, events), key=str
    )


@pytest.mark.parametrize("comparison", COMPARISONS)
def test_comparison_finds_matches_across_many_slices(wary_spark, comparison):
    rng = random.Random(5)
    zigzag_values = [abs(i % 300 - 150) // 9 + rng.randrange(3) for i in range(700)]
    events = [
        (1, i, i, rng.choice("xy"), value) for i, value in enumerate(zigzag_values)
    ]
    pattern = Pattern.begin("a", X).followed_by(
        "b", Y, Compare("value", comparison, "a.value")
    )
    matcher = Matcher(pattern, ["key"], ["time", "id"])
    attempts = matcher.attempts(from_records(wary_spark, events, SCHEMA))
    assert_rows(
        summarize_attempts(matcher, attempts), simulate_all_attempts(matcher, events)
    )


@pytest.mark.parametrize("session", ["spark", "wary_spark"])
def test_long_increasing_sequence_with_final_drop_avoids_quadratic_work(
    request, session
):
    last_id = 70_000
    df = request.getfixturevalue(session).range(last_id + 1)
    df = df.selectExpr("id < 0 AS key", "id", f"if(id = {last_id}, -1, id) AS value")
    pattern = Pattern.begin("a").followed_by(
        "b", given=Compare("value", "<", "a.value")
    )
    matches = Matcher(pattern, ["key"], ["id"]).matches(df)
    assert_rows(matches.groupBy("b.id").count(), [(last_id, last_id)])


@settings(database=None, deadline=None)
@given(st.lists(st.integers(0, 9), max_size=40), st.integers(0, 10))
def test_tree_search_matches_linear_search(values, limit):
    starts = np.arange(len(values) + 1)
    expected = [
        next((i for i in starts[s:-1] if values[i] < limit), len(values))
        for s in starts
    ]
    assert (
        first_below(np.array(values), starts, np.full_like(starts, limit)).tolist()
        == expected
    )


def test_partition_key_determines_event_adjacency(spark):
    trades = from_records(
        spark, ["buy", "sell", "sell", "buy", "sell", "buy"], "kind string", "id"
    )
    sell = Pattern.begin("a", "kind = 'sell'")
    patterns = {"strict": sell.next("b", "kind = 'buy'"), "any": sell.followed_by("b")}

    def match_pairs(keys):
        matches = Matcher(patterns, keys, ["id"]).matches(trades)
        return matches.selectExpr("pattern", "a.id AS a", "b.id AS b")

    assert_rows(match_pairs(["kind"]), [("any", 2, 3), ("any", 3, 5)])
    adjacent_pairs = [("any", n, n + 1) for n in (2, 3, 5)]
    assert_rows(match_pairs([]), [("strict", 3, 4), ("strict", 5, 6), *adjacent_pairs])


@pytest.mark.parametrize(
    "build",
    [
        lambda: Pattern.begin("a").next("a"),
        lambda: Pattern.begin("a").within(SHORT_TIMEOUT).then(Pattern.begin("b")),
        lambda: Pattern.from_spec({"stages": [{"name": "a", "strict": True}]}),
        lambda: Compare("value", "=", "a.value"),
        lambda: Matcher(Pattern.begin("key"), ["key"], ["id"]),
    ],
)
def test_rejects_invalid_patterns(build):
    with pytest.raises(ValueError):
        build()
