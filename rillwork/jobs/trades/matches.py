"""Batch pattern matching over stored trades."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rillwork.jobs.trades.patterns import (
    ACCOUNT_KEY,
    BASIC_PATTERNS,
    CHURN,
    DELAY_US,
    IS_BUY,
    HAS_ACCOUNT_AND_TIME,
    IS_SELL,
    QUICK_MATCH_WINDOW,
    SELL_THEN_CHEAPER_BUY,
    SELL_THEN_NEXT_BUY,
    SELL_THEN_QUICK_BUY,
    TIME_ORDER,
    event_id_exprs,
    flatten_matches,
    build_arrival_order_matcher,
    build_event_time_matcher,
    read_valid_trades,
)
from rillwork.operators.patterns import Pattern
from rillwork.plans.scratch import materialize, create_scratch_folder
from rillwork.plans.timeline import Timeline
from rillwork.sources.tables import Source, open_table, read_table, table_path

# Format string for an event; takes its type and id.
EVENT_FORMAT = "Event{type='%s', id=%s}"


def match_stored_trades(
    spark: SparkSession, source: Source, patterns: Mapping[str, Pattern]
) -> DataFrame:
    """Match patterns per account in event-time order. Batch equivalent of `match_trades`."""
    matcher = build_event_time_matcher(patterns)
    trades = open_table(spark, source, "trade_events").where(HAS_ACCOUNT_AND_TIME)
    return flatten_matches(matcher.matches(trades), matcher)


def list_trade_matches(
    spark: SparkSession,
    source: Source,
    output: str,
    key: str,
    patterns: Mapping[str, Pattern] = BASIC_PATTERNS,
) -> DataFrame:
    """Match patterns per `key` in arrival order and return the events of every match.

    The formatted events are also written to `output` as text, partitioned by pattern.
    """
    trades = open_table(spark, source, "trade_events").dropna(subset=[key])
    matcher = build_arrival_order_matcher(patterns, [key])
    matched_events = matcher.list_events(matcher.matches(trades)).select(
        "pattern",
        F.col("first_event.event_id").alias("match_id"),
        "stage",
        "event.event_id",
        F.format_string(EVENT_FORMAT, "event.trade_type", "event.event_id").alias(
            "printed"
        ),
    )
    matched_events = materialize(matched_events)
    matched_events.select("pattern", "printed").write.partitionBy("pattern").text(
        output
    )
    return matched_events


def trade_patterns_by_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the events matched by the basic patterns when trades are keyed by type.

    Sells and buys never share a key, so the strict pattern has no matches.
    """
    trades = read_table(spark, data_dir, "trade_events").select(
        "event_id", "trade_type"
    )
    output = f"{create_scratch_folder(spark, 'patterns')}/printed"
    return list_trade_matches(spark, trades, output, "trade_type")


def sell_then_next_buy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return sells immediately followed by a buy in the same account."""
    matches = build_event_time_matcher(SELL_THEN_NEXT_BUY).matches(
        read_valid_trades(spark, data_dir)
    )
    return matches.selectExpr(
        *ACCOUNT_KEY, *event_id_exprs(SELL_THEN_NEXT_BUY), f"{DELAY_US} AS delay_us"
    )


def sell_then_first_buy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pair each sell with its account's first subsequent buy and count the events between them."""
    timeline = Timeline.of(
        read_valid_trades(spark, data_dir), ACCOUNT_KEY, TIME_ORDER
    ).running_sum(place="1")
    timeline = timeline.following(
        buy=f"if({IS_BUY}, struct(event_id, event_time, place), NULL)"
    )
    return timeline.rows.where(f"{IS_SELL} AND buy IS NOT NULL").selectExpr(
        *ACCOUNT_KEY,
        "event_id AS sell_id",
        "buy.event_id AS buy_id",
        "buy.place - place - 1 AS skipped",
        "unix_micros(buy.event_time) - unix_micros(event_time) AS delay_us",
    )


def sell_then_buy_within(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return sells followed by a buy within 5 seconds, with a label and the price difference."""
    matches = build_event_time_matcher(SELL_THEN_QUICK_BUY).matches(
        read_valid_trades(spark, data_dir, "price")
    )
    return matches.selectExpr(
        *ACCOUNT_KEY,
        *event_id_exprs(SELL_THEN_QUICK_BUY),
        "concat(sell.trade_type, '->', buy.trade_type) AS label",
        "buy.price - sell.price AS price_difference",
    )


def sell_then_cheaper_buy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return sells followed by a buy at a lower price within 5 seconds."""
    matches = build_event_time_matcher(SELL_THEN_CHEAPER_BUY).matches(
        read_valid_trades(spark, data_dir, "price")
    )
    price_exprs = ["sell.price AS sell_price", "buy.price AS buy_price"]
    return matches.selectExpr(
        *ACCOUNT_KEY, *event_id_exprs(SELL_THEN_CHEAPER_BUY), *price_exprs
    )


def sell_timeouts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return sells not followed by a buy within 5 seconds, with their expiry time."""
    timeouts = build_event_time_matcher(SELL_THEN_QUICK_BUY).timeouts(
        read_valid_trades(spark, data_dir)
    )
    return timeouts.select(
        *ACCOUNT_KEY,
        F.col("sell.event_id").alias("sell_id"),
        F.col("sell.event_time").alias("sell_time"),
        (F.col("sell.event_time") + QUICK_MATCH_WINDOW).alias("expired_at"),
    )


def sell_sell_buy_composed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match a composed pattern: a sell, then a later sell immediately followed by a buy."""
    composed = BASIC_PATTERNS["single"].then(BASIC_PATTERNS["strict"])
    matches = build_event_time_matcher(composed).matches(
        read_valid_trades(spark, data_dir)
    )
    return matches.selectExpr(*ACCOUNT_KEY, *event_id_exprs(composed))


def unkeyed_sell_then_buy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return sells followed by a buy in any account within 5 seconds, flagging adjacent pairs."""
    trades = read_table(spark, data_dir, "trade_events").where("event_time IS NOT NULL")
    timeline = Timeline.of(trades, [], TIME_ORDER).following(
        buy=f"if({IS_BUY}, struct(event_id, event_time), NULL)", next_id="event_id"
    )
    within_window = F.col("buy.event_time") < F.col("event_time") + QUICK_MATCH_WINDOW
    return timeline.rows.where(F.expr(IS_SELL) & within_window).selectExpr(
        "event_id AS sell_id",
        "buy.event_id AS buy_id",
        "buy.event_id = next_id AS adjacent",
    )


def custom_pattern_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return matches of the four-stage churning pattern, which uses every stage type."""
    matches = match_stored_trades(
        spark, table_path(data_dir, "trade_events"), {"churn": CHURN}
    )
    return matches.select(*ACCOUNT_KEY, *[f"{name}_id" for name in CHURN.names])
