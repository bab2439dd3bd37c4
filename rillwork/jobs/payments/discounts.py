"""The discount rule: a payment is eligible if price times discount is strictly below its limit."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rillwork.functions.times import HOUR, utc_date
from rillwork.operators.counters import Counter
from rillwork.operators.loops import Loop
from rillwork.operators.rules import is_discount
from rillwork.operators.transforms import first_per_key
from rillwork.sinks import Target, open_store
from rillwork.sinks.store import Table, Write
from rillwork.sources.streams import open_stream
from rillwork.sources.tables import Source, read_table
from rillwork.streaming.job import StreamJob
from rillwork.streaming.replay import Replay
from rillwork.streaming.state import State

AMOUNT = "price * discount"
HAS_USER = "userid <> ''"
MAX_RECENT_ACTIONS = 100
MAX_DISCOUNT_PASSES = 50

COUPONS = Table(
    "coupons",
    "userid string, payment_id bigint, paid_at timestamp, amount decimal(28,8)",
    key=["userid"],
)
REPEATED_DISCOUNTS = Table(
    "repeated_discounts",
    "payment_id bigint, passes int, amount decimal(18,2), finished boolean",
)


def is_eligible() -> Column:
    """Return the discount eligibility predicate. A null price, discount or limit yields null."""
    return is_discount(F.col("discount"), F.col("price"), F.col("price_limit"))


def with_recent_actions(payments: DataFrame, actions: DataFrame) -> DataFrame:
    """Return one row per payment with the payer's action count over the trailing hour."""
    counter = Counter(["userid"], "received_at", "action_id")
    user_actions = actions.where(HAS_USER)
    return counter.counts_as_of(
        user_actions, payments, "paid_at", "payment_id", recent_actions=HOUR
    )


def issue_coupons(
    spark: SparkSession, source: Source, output: Target, progress: str
) -> StreamJob:
    """Issue one coupon per user for their first eligible payment. Coupons are never updated."""

    def process_batch(payments: DataFrame, _: State) -> list[Write]:
        return [COUPONS.insert_new(first_per_key(payments, ["userid"], ["payment_id"]))]

    eligible = (
        open_stream(spark, source, "payments").where(HAS_USER).where(is_eligible())
    )
    candidates = eligible.selectExpr(
        "userid", "payment_id", "paid_at", f"{AMOUNT} AS amount"
    )
    return StreamJob(candidates, process_batch, open_store(spark, output), progress)


def discount_until_below_limit(
    spark: SparkSession,
    source: Source,
    output: Target,
    progress: str,
    max_passes: int = MAX_DISCOUNT_PASSES,
) -> StreamJob:
    """Reapply each payment's discount, rounding to cents, until the amount is below its limit."""
    loop = Loop(
        step=lambda amount: F.round(amount * F.col("discount"), 2),
        feed_back=lambda amount: amount >= F.col("price_limit"),
        max_passes=max_passes,
    )

    def process_batch(payments: DataFrame, _: State) -> list[Write]:
        discounted = loop.run(payments, "price").withColumnRenamed(
            "final_value", "amount"
        )
        return [REPEATED_DISCOUNTS.append(discounted)]

    valid_payments = (
        open_stream(spark, source, "payments", in_any_order=True)
        .select("payment_id", "price", "discount", "price_limit")
        .dropna()
        .where("discount BETWEEN 0 AND 1")
        .dropDuplicates(["payment_id"])
    )
    return StreamJob(
        valid_payments,
        process_batch,
        open_store(spark, output),
        progress,
        stateful_source=True,
    )


def repeated_discount_loop_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of discount iterations and the final amount for each payment."""
    replay = Replay(read_table(spark, data_dir, "payments"))
    return replay.run(discount_until_below_limit(spark, *replay.locations)).read(
        REPEATED_DISCOUNTS
    )


def discount_daily_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return eligibility counts and the exact total eligible amount per UTC date and channel."""
    payments = (
        read_table(spark, data_dir, "payments").drop("userid", "disputed").distinct()
    )
    eligible = is_eligible()
    return payments.groupBy(utc_date("paid_at").alias("paid_date"), "channel").agg(
        F.count_if(eligible).alias("eligible"),
        F.count_if(~eligible).alias("ineligible"),
        F.count_if(eligible.isNull()).alias("undecided"),
        F.sum(F.when(eligible, F.expr(AMOUNT)).otherwise(0)).alias("eligible_amount"),
    )


def discount_with_frequency_guard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag eligible payments whose payer had fewer than 100 actions in the trailing hour."""
    payments = read_table(spark, data_dir, "payments").select(
        "payment_id", "paid_at", "userid", is_eligible().alias("eligible")
    )
    enriched = with_recent_actions(
        payments, read_table(spark, data_dir, "user_actions")
    )
    granted_expr = f"eligible AND recent_actions < {MAX_RECENT_ACTIONS} AS granted"
    return enriched.selectExpr("payment_id", "recent_actions", granted_expr)
