"""Conversion funnel analysis from views to clicks to purchases."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession

from rillwork.functions.times import DAY
from rillwork.operators.counters import Counter
from rillwork.operators.patterns import Matcher, Pattern
from rillwork.plans.scratch import materialize_as_table
from rillwork.sources.tables import Source, open_table, table_path

FUNNEL = (
    Pattern.begin("view", "event_type = 'view'")
    .followed_by("click", "event_type = 'click'")
    .followed_by("purchase", "event_type = 'purchase'")
)


def follow_views(
    spark: SparkSession, source: Source, period: timedelta = DAY
) -> DataFrame:
    """Return each view with the click and purchase that follow within `period`, if any.

    `recent_views` counts the user's views in the trailing `period`. In a DataFrame source, `ts` may
    be a timestamp with or without a time zone, or epoch milliseconds. Events with a null in any
    required column are dropped.
    """
    order_by = ["ts", "event_id", "event_type"]
    events = open_table(spark, source, "events").select("user_id", *order_by).dropna()
    attempts = Matcher(FUNNEL.within(period), ["user_id"], order_by).attempts(events)
    views = attempts.selectExpr(
        "user_id",
        "view.event_id AS view_id",
        "view.ts AS viewed_at",
        "click.ts AS clicked_at",
        "purchase.ts AS purchased_at",
    )
    view_counter = Counter(["user_id"], "viewed_at", "view_id")
    return view_counter.trailing_counts(
        materialize_as_table(views), recent_views=period
    )


def event_purchase_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each view's 24-hour conversion funnel and the user's trailing 24-hour view count."""
    views = follow_views(spark, table_path(data_dir, "events"))
    return views.withColumnRenamed("recent_views", "day_views")
