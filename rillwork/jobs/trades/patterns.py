"""Pattern definitions and event ordering shared by the trade jobs."""

from collections.abc import Mapping, Sequence
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession

from rillwork.operators.patterns import Compare, Matcher, Pattern
from rillwork.sources.tables import read_table

ACCOUNT_KEY = ["account_id"]
TIME_ORDER = ["event_time", "event_id"]
HAS_ACCOUNT_AND_TIME = "account_id IS NOT NULL AND event_time IS NOT NULL"

IS_SELL = "trade_type = 'sell'"
IS_BUY = "trade_type = 'buy'"
QUICK_MATCH_WINDOW = timedelta(seconds=5)

# Requires a match with stages named `sell` and `buy`.
DELAY_US = "unix_micros(buy.event_time) - unix_micros(sell.event_time)"

SELL_THEN_NEXT_BUY = Pattern.begin("sell", IS_SELL).next("buy", IS_BUY)
SELL_THEN_BUY = Pattern.begin("sell", IS_SELL).followed_by("buy", IS_BUY)
SELL_THEN_QUICK_BUY = SELL_THEN_BUY.within(QUICK_MATCH_WINDOW)
SELL_THEN_CHEAPER_BUY = (
    Pattern.begin("sell", IS_SELL)
    .followed_by("buy", IS_BUY, given=Compare("price", "<", "sell.price"))
    .within(QUICK_MATCH_WINDOW)
)
ROUND_TRIP = (
    Pattern.begin("start", IS_SELL)
    .followed_by("middle", IS_BUY, given=Compare("price", "<", "start.price"))
    .followed_by("end", IS_SELL, given=Compare("price", ">", "middle.price"))
    .within(QUICK_MATCH_WINDOW)
)

# A single sell, a sell immediately followed by a buy, and a sell followed by any event.
BASIC_PATTERNS = {
    "single": Pattern.begin("start", IS_SELL),
    "strict": Pattern.begin("middle", IS_SELL).next("end", IS_BUY),
    "followed": Pattern.begin("start", IS_SELL).followed_by("any"),
}

# A position is sold and bought back at little or no loss, the next trade is at a similar price,
# and the position is resold at or above the buy price, all within a minute.
CHURN = (
    Pattern.begin("sell", IS_SELL)
    .followed_by("buy", IS_BUY, given=Compare("price", "<=", "sell.price * 1.01"))
    .next(
        "sequel",
        "trade_type <> 'cancel'",
        "abs(sequel.price - buy.price) <= sell.price * 0.02",
    )
    .followed_by("resale", IS_SELL, given=Compare("price", ">=", "buy.price"))
    .within(timedelta(minutes=1))
)


def build_event_time_matcher(patterns: Pattern | Mapping[str, Pattern]) -> Matcher:
    """Build a matcher keyed by account and ordered by event time."""
    return Matcher(patterns, ACCOUNT_KEY, TIME_ORDER)


def build_arrival_order_matcher(
    patterns: Mapping[str, Pattern], keys: Sequence[str]
) -> Matcher:
    """Build a matcher ordered by `event_id`, ignoring event time."""
    if any(pattern.bound is not None for pattern in patterns.values()):
        raise ValueError(
            "a time bound needs matching in event time, not in arrival order"
        )
    return Matcher(patterns, keys, ["event_id"])


def read_valid_trades(
    spark: SparkSession, data_dir: str, *extra_columns: str
) -> DataFrame:
    """Read trades with a non-null account and event time, with their type and `extra_columns`."""
    trades = read_table(spark, data_dir, "trade_events").where(HAS_ACCOUNT_AND_TIME)
    return trades.select(*ACCOUNT_KEY, *TIME_ORDER, "trade_type", *extra_columns)


def flatten_matches(
    matches: DataFrame, matcher: Matcher, *extra_columns: str
) -> DataFrame:
    """Flatten matches to pattern, account, per-stage id and price, and `extra_columns`."""
    stage_exprs = [
        f"`{name}`.{field} AS `{name}_{suffix}`"
        for name in matcher.stage_names
        for field, suffix in (("event_id", "id"), ("price", "price"))
    ]
    return matches.selectExpr("pattern", *ACCOUNT_KEY, *stage_exprs, *extra_columns)


def event_id_exprs(pattern: Pattern) -> list[str]:
    """Return SQL expressions that select each stage's event id as `<stage>_id`."""
    return [f"`{name}`.event_id AS `{name}_id`" for name in pattern.names]
