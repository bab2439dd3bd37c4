"""Metrics for monitoring and tuning the sell-then-buy pattern."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rillwork.functions.times import HOUR, MINUTE, period_start, utc_date
from rillwork.jobs.trades.patterns import (
    ACCOUNT_KEY,
    DELAY_US,
    SELL_THEN_BUY,
    SELL_THEN_QUICK_BUY,
    build_event_time_matcher,
    read_valid_trades,
)
from rillwork.operators.backtests import count_hits
from rillwork.operators.counters import Counter
from rillwork.operators.lateness import with_lateness
from rillwork.plans.scratch import materialize

MATCHES_PER_MINUTE = 10
PERCENTILES = [50, 90, 99]
CANDIDATE_DELAYS_MS = [0, 1000, 5000, 60_000, 3_600_000]

# The relative rank error of a reported percentile is at most 1 / PERCENTILE_ACCURACY.
PERCENTILE_ACCURACY = 2000


def sell_outcomes_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return 5-second match and timeout counts and the mean delay, by UTC hour of the sell."""
    attempts = build_event_time_matcher(SELL_THEN_QUICK_BUY).attempts(
        read_valid_trades(spark, data_dir)
    )
    return attempts.groupBy(
        period_start("sell.event_time", HOUR).alias("hour_start")
    ).agg(
        F.count("*").alias("sells"),
        F.count("buy").alias("matched"),
        F.count_if(F.col("buy").isNull()).alias("expired"),
        (F.avg(F.expr(DELAY_US)) / 1000).alias("mean_delay_ms"),
    )


def repeated_match_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return quick sell-buy matches where the account's rolling one-minute count is at least 10."""
    matches = build_event_time_matcher(SELL_THEN_QUICK_BUY).matches(
        read_valid_trades(spark, data_dir)
    )
    events = matches.selectExpr(
        *ACCOUNT_KEY, "sell.event_id AS sell_id", "buy.event_time AS matched_at"
    )
    counter = Counter(ACCOUNT_KEY, "matched_at", "sell_id")
    alerts = counter.alerts(materialize(events), MINUTE, MATCHES_PER_MINUTE)
    return alerts.withColumnRenamed("period_count", "minute_count")


def approx_match_delay_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate daily percentiles of the sell-to-next-buy delay using mergeable sketches."""
    matches = build_event_time_matcher(SELL_THEN_BUY).matches(
        read_valid_trades(spark, data_dir)
    )
    probabilities = [percentile / 100 for percentile in PERCENTILES]
    daily_stats = matches.groupBy(utc_date("sell.event_time").alias("sell_date")).agg(
        F.count("*").alias("matches"),
        F.percentile_approx(F.expr(DELAY_US), probabilities, PERCENTILE_ACCURACY).alias(
            "delays"
        ),
    )
    delay_by_percentile = F.map_from_arrays(F.lit(PERCENTILES), "delays")
    exploded = daily_stats.select(
        "*", F.explode(delay_by_percentile).alias("pct", "delay_us")
    )
    return exploded.select("sell_date", "pct", "matches", "delay_us")


def watermark_delay_losses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the trades each candidate delay would drop under global and per-account watermarks."""
    trades = read_valid_trades(spark, data_dir)

    def count_dropped(scope: str, keys: list[str]) -> DataFrame:
        drop_conditions = {
            (scope, ms): f"late_by > {ms * 1000}" for ms in CANDIDATE_DELAYS_MS
        }
        trades_with_lateness = with_lateness(trades, "event_id", "event_time", keys)
        return count_hits(
            trades_with_lateness, ACCOUNT_KEY, ["scope", "delay_ms"], drop_conditions
        )

    drop_counts = count_dropped("stream", []).union(
        count_dropped("account", ACCOUNT_KEY)
    )
    return drop_counts.selectExpr(
        "scope",
        "bigint(delay_ms) AS delay_ms",
        "tested AS events",
        "hits AS dropped",
        "keys_hit AS accounts_hit",
    )
