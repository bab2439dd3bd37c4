"""Streaming pattern matching over trades."""

from collections.abc import Mapping
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rillwork.functions.times import MINUTE, Clock
from rillwork.jobs.trades.patterns import (
    ACCOUNT_KEY,
    CHURN,
    IS_BUY,
    HAS_ACCOUNT_AND_TIME,
    IS_SELL,
    QUICK_MATCH_WINDOW,
    ROUND_TRIP,
    SELL_THEN_QUICK_BUY,
    event_id_exprs,
    flatten_matches,
    build_arrival_order_matcher,
    build_event_time_matcher,
)
from rillwork.operators.patterns import Matcher, Outcome, Pattern
from rillwork.sinks import Target, open_store
from rillwork.sinks.store import Table, Write
from rillwork.sources.streams import open_stream
from rillwork.sources.tables import SCHEMAS, Source, read_table
from rillwork.streaming.job import StreamJob
from rillwork.streaming.ordering import (
    buffer_until_watermark,
    admit_ordered_rows,
    split_late,
)
from rillwork.streaming.patterns import match_micro_batch
from rillwork.streaming.replay import Replay
from rillwork.streaming.state import State

ALLOWED_DELAY = timedelta(seconds=5)

_SELL = Pattern.begin("first", IS_SELL)
ACCOUNT_PATTERNS = {
    "single": _SELL,
    "strict": _SELL.next("second", IS_BUY),
    "followed": _SELL.followed_by("second"),
}
_SELL_SELL_BUY = (
    Pattern.begin("start", IS_SELL).followed_by("middle", IS_SELL).next("end", IS_BUY)
)
TIMED_AND_UNTIMED = {
    "timed": _SELL_SELL_BUY.within(QUICK_MATCH_WINDOW),
    "untimed": _SELL_SELL_BUY,
}

_DECISION_SCHEMA = "account_id bigint, sell_id bigint, outcome string, buy_id bigint, decided_at timestamp"
MATCHED_SELLS = Table("matched_sells", _DECISION_SCHEMA)
TIMED_OUT_SELLS = Table("timed_out_sells", _DECISION_SCHEMA)
LATE_TRADES = Table("late_trades", SCHEMAS["trade_events"])


def matches_table(matcher: Matcher) -> Table:
    """Define the output table for matches, with id and price columns for each stage."""
    stage_columns = [
        f"`{name}_id` bigint, `{name}_price` decimal(12,2)"
        for name in matcher.stage_names
    ]
    return Table(
        "trade_matches",
        ", ".join(["pattern string, account_id bigint", *stage_columns]),
    )


def timeouts_table(matcher: Matcher) -> Table:
    """Define the output table for timeouts. `expired_at` is null if there is no time bound."""
    return Table(
        "trade_timeouts", f"{matches_table(matcher).columns}, expired_at timestamp"
    )


def match_trades(
    spark: SparkSession,
    source: Source,
    output: Target,
    progress: str,
    patterns: Mapping[str, Pattern],
    in_event_time: bool = True,
) -> StreamJob:
    """Match patterns per account and write each match once, tagged with its pattern name.

    Trades arrive and are matched in `event_time` order, or in `event_id` order if
    `in_event_time` is false.
    """
    matcher = _build_account_matcher(patterns, in_event_time)

    def process_batch(batch: DataFrame, state: State) -> list[Write]:
        attempts = match_micro_batch(
            admit_ordered_rows(batch, state, matcher.order), state, matcher
        )
        matches = flatten_matches(Outcome.MATCHED.of(attempts), matcher)
        return [matches_table(matcher).append(matches)]

    trades = open_stream(spark, source, "trade_events").dropna(
        subset=[*ACCOUNT_KEY, *matcher.order]
    )
    return StreamJob(trades, process_batch, open_store(spark, output), progress)


def decide_trade_patterns(
    spark: SparkSession,
    source: Source,
    output: Target,
    progress: str,
    patterns: Mapping[str, Pattern],
    allowed_delay: timedelta = ALLOWED_DELAY,
) -> StreamJob:
    """Write pattern matches and timeouts for an out-of-order trade stream.

    Trades arrive in `event_id` order and are reordered by event time. Trades more than
    `allowed_delay` late go to a separate table. Each timeout includes the stages matched so far.
    Partial matches still pending at the end of the input time out at that point.
    """
    matcher = build_event_time_matcher(patterns)

    def process_batch(batch: DataFrame, state: State) -> list[Write]:
        attempts, late = _reorder_and_match(batch, state, matcher, allowed_delay)
        deadline = F.timestamp_micros(matcher.deadline(Clock.of(batch, "event_time")))
        timeouts = Outcome.TIMEOUT.of(attempts).withColumn("expired_at", deadline)
        return [
            matches_table(matcher).append(
                flatten_matches(Outcome.MATCHED.of(attempts), matcher)
            ),
            timeouts_table(matcher).append(
                flatten_matches(timeouts, matcher, "expired_at")
            ),
            LATE_TRADES.append(late),
        ]

    trades = open_stream(spark, source, "trade_events").where(HAS_ACCOUNT_AND_TIME)
    return StreamJob(trades, process_batch, open_store(spark, output), progress)


def decide_sells(
    spark: SparkSession,
    source: Source,
    output: Target,
    progress: str,
    allowed_delay: timedelta = ALLOWED_DELAY,
) -> StreamJob:
    """Determine whether a buy follows each sell within 5 seconds on an out-of-order stream.

    Trades arrive in `event_id` order and are reordered by event time. Matches, timeouts and
    trades more than `allowed_delay` late are written to three separate tables.
    """
    matcher = build_event_time_matcher(SELL_THEN_QUICK_BUY)

    def process_batch(batch: DataFrame, state: State) -> list[Write]:
        attempts, late = _reorder_and_match(batch, state, matcher, allowed_delay)
        decided_at = F.coalesce(
            "buy.event_time", F.col("sell.event_time") + QUICK_MATCH_WINDOW
        )
        decisions = attempts.withColumn("decided_at", decided_at).selectExpr(
            *ACCOUNT_KEY, *event_id_exprs(SELL_THEN_QUICK_BUY), "outcome", "decided_at"
        )
        return [
            MATCHED_SELLS.append(Outcome.MATCHED.of(decisions)),
            TIMED_OUT_SELLS.append(Outcome.TIMEOUT.of(decisions)),
            LATE_TRADES.append(late),
        ]

    trades = open_stream(spark, source, "trade_events").where(HAS_ACCOUNT_AND_TIME)
    return StreamJob(trades, process_batch, open_store(spark, output), progress)


def account_patterns_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return tagged matches of three patterns per account, in arrival order, across a restart."""
    matches = _replay_matches(spark, data_dir, ACCOUNT_PATTERNS, in_event_time=False)
    return matches.select("pattern", *ACCOUNT_KEY, "first_id", "second_id")


def round_trip_pattern_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return round trips (sell, buy lower, resell higher) within 5 seconds, with their gain."""
    matches = _replay_matches(spark, data_dir, {"round_trip": ROUND_TRIP})
    gain_expr = "end_price - middle_price AS gain"
    return matches.selectExpr(
        *ACCOUNT_KEY, "start_id", "middle_id", "end_id", gain_expr
    )


def custom_pattern_matches_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the same matches as `custom_pattern_matches`, computed across a stream restart."""
    matches = _replay_matches(spark, data_dir, {"churn": CHURN})
    return matches.select(*ACCOUNT_KEY, *[f"{name}_id" for name in CHURN.names])


def sell_matches_and_timeouts_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay trades in arrival order and return the match or timeout for each on-time sell."""
    replay = Replay(read_table(spark, data_dir, "trade_events"), order_by="event_id")
    store = replay.run(decide_sells(spark, *replay.locations))
    return store.read(MATCHED_SELLS).union(store.read(TIMED_OUT_SELLS))


def custom_pattern_timeouts_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return timed and untimed sell-sell-buy matches and timeouts, across a stream restart."""
    replay = Replay(read_table(spark, data_dir, "trade_events"), order_by="event_id")
    store = replay.run(
        decide_trade_patterns(spark, *replay.locations, TIMED_AND_UNTIMED, MINUTE)
    )
    matcher = build_event_time_matcher(TIMED_AND_UNTIMED)
    matches = store.read(matches_table(matcher)).withColumn("outcome", F.lit("matched"))
    timeouts = store.read(timeouts_table(matcher)).withColumn(
        "outcome", F.lit("timeout")
    )
    return matches.unionByName(timeouts, allowMissingColumns=True).select(
        "pattern",
        *ACCOUNT_KEY,
        "start_id",
        "middle_id",
        "end_id",
        "outcome",
        "expired_at",
    )


def _reorder_and_match(
    batch: DataFrame, state: State, matcher: Matcher, allowed_delay: timedelta
) -> tuple[DataFrame, DataFrame]:
    """Match on-time trades in event-time order and return the attempts and the late trades."""
    on_time, late = split_late(batch, state, "event_id", "event_time", allowed_delay)
    return (
        match_micro_batch(
            buffer_until_watermark(on_time, state, "event_time"), state, matcher
        ),
        late,
    )


def _build_account_matcher(
    patterns: Mapping[str, Pattern], in_event_time: bool
) -> Matcher:
    return (
        build_event_time_matcher(patterns)
        if in_event_time
        else build_arrival_order_matcher(patterns, ACCOUNT_KEY)
    )


def _replay_matches(
    spark: SparkSession,
    data_dir: str,
    patterns: Mapping[str, Pattern],
    in_event_time: bool = True,
) -> DataFrame:
    matcher = _build_account_matcher(patterns, in_event_time)
    replay = Replay(
        read_table(spark, data_dir, "trade_events"), order_by=matcher.order[0]
    )
    store = replay.run(match_trades(spark, *replay.locations, patterns, in_event_time))
    return store.read(matches_table(matcher))
