"""Compute a per-action alert threshold from the distribution of hourly bucket sizes."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rillwork.functions.times import HOUR, period_start, utc_date
from rillwork.jobs.actions.keys import KEY_FIELDS
from rillwork.plans.scratch import materialize, create_scratch_folder
from rillwork.sources.tables import read_table

MAX_ALERT_PERCENT = 1
THRESHOLDS_SCHEMA = "action_name string, threshold bigint, train_buckets bigint"


def build_bucket_histogram(actions: DataFrame) -> DataFrame:
    """Count the `buckets` of each `size` per action and `day`.

    A bucket groups actions by user, address, action name and UTC hour. The distinct sizes sum to
    at most the action count n, so there are fewer than sqrt(2n) rows per action and day.
    """
    bucket_keys = [*KEY_FIELDS.split(","), "hour"]
    named_actions = actions.where("action_name IS NOT NULL")
    events = named_actions.withColumn("hour", period_start("received_at", HOUR))
    deduplicated = events.select("action_id", *bucket_keys).distinct()
    bucket_sizes = deduplicated.groupBy(*bucket_keys).agg(F.count("*").alias("size"))
    day = F.unix_date(utc_date("hour")).alias("day")
    return bucket_sizes.groupBy("action_name", day, "size").agg(
        F.count("*").alias("buckets")
    )


def learn_thresholds(histogram: DataFrame, output_path: str) -> None:
    """Write, per action, the lowest threshold that at most 1% of its buckets reach."""
    size_counts = histogram.groupBy("action_name", "size").agg(
        F.sum("buckets").alias("buckets")
    )
    action_window = Window.partitionBy("action_name")
    tail_count = F.sum("buckets").over(action_window.orderBy(F.desc("size")))
    exceeds_alert_rate = (
        tail_count * 100 > F.sum("buckets").over(action_window) * MAX_ALERT_PERCENT
    )
    thresholds = (
        size_counts.withColumn("too_common", exceeds_alert_rate)
        .groupBy("action_name")
        .agg(
            F.expr("max(if(too_common, size, 0)) + 1 AS threshold"),
            F.sum("buckets").alias("train_buckets"),
        )
    )
    thresholds.write.parquet(output_path)


def learned_alert_thresholds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train per-action thresholds with the latest day held out, and count that day's alerts."""
    histogram = materialize(
        build_bucket_histogram(read_table(spark, data_dir, "user_actions"))
    )
    [latest_day] = histogram.agg(F.max("day")).first()
    output_path = f"{create_scratch_folder(spark, 'thresholds')}/thresholds"
    learn_thresholds(histogram.where(F.col("day") < latest_day), output_path)

    thresholds = spark.read.schema(THRESHOLDS_SCHEMA).parquet(output_path)
    holdout = thresholds.join(
        histogram.where(F.col("day") == latest_day), "action_name", "left"
    )
    return holdout.groupBy(*thresholds.columns).agg(
        F.expr("coalesce(sum(buckets), 0) AS test_buckets"),
        F.expr("sum(if(size >= threshold, buckets, 0)) AS test_alerts"),
    )
