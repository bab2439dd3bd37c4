"""Batch jobs over historical readings."""

from pyspark.sql import DataFrame, SparkSession

from rillwork.jobs.readings.streams import IS_VALID, METER_KEY, sum_and_reset
from rillwork.operators.keyed_state import fold_by_key
from rillwork.operators.transforms import route
from rillwork.operators.windows import count_windows, window_means
from rillwork.plans.scratch import create_scratch_folder
from rillwork.sources.tables import SCHEMAS, Source, open_table, read_table, table_path

BACKFILL_SIZES = [2, 5, 100]
SIGN_BRANCHES = {"above_zero": "reading > 0", "zero_or_below": "reading <= 0"}


def split_readings(spark: SparkSession, source: Source, output: str) -> None:
    """Write readings partitioned by sign branch, in one pass and without a shuffle."""
    routed = route(
        open_table(spark, source, "keyed_readings"), SIGN_BRANCHES, otherwise="unknown"
    )
    routed.write.parquet(output, partitionBy="branch")


def reading_split_by_sign(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write readings to positive, non-positive and unknown partitions, and read them back."""
    output = f"{create_scratch_folder(spark, 'split')}/readings"
    split_readings(spark, table_path(data_dir, "keyed_readings"), output)
    written = spark.read.schema(SCHEMAS["keyed_readings"] + ", branch string").parquet(
        output
    )
    return written.select("branch", "reading_id", "meter_id", "reading")


def count_window_mean_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each meter's integer means over count windows of 2, 5 and 100 readings."""
    readings = read_table(spark, data_dir, "keyed_readings").where(IS_VALID)
    means = window_means(
        count_windows(readings, METER_KEY, "reading_id", "reading", BACKFILL_SIZES)
    )
    return means.selectExpr(
        *METER_KEY, "window_size", "window_no", "last_id AS last_reading_id", "mean"
    )


def keyed_sum_and_reset_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rows that the sum-and-reset logic emits for historical readings."""
    readings = read_table(spark, data_dir, "keyed_readings").where(IS_VALID)
    return fold_by_key(readings, METER_KEY, ["reading_id"], sum_and_reset()).outputs
