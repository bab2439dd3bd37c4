"""Skew detection: find hot keys that have too many rows for one task."""

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rillwork.plans.inspection import input_bytes
from rillwork.session import int_setting

# Inputs below this size on disk fit in a single task, so skew detection is skipped.
MIN_INPUT_BYTES_SETTING = "spark.rillwork.skew.minInputBytes"
DEFAULT_MIN_INPUT_BYTES = 512 * 2**10

# Keys with at most this many rows are not worth splitting, regardless of their share of the data.
MIN_HOT_ROWS_SETTING = "spark.rillwork.skew.minHotRows"
DEFAULT_MIN_HOT_ROWS = 10_000

# Hot-key slices are sized so that this many make up one task's fair share of the rows.
SLICES_PER_TASK = 8

_BUCKETS_PER_TASK = 32
_MIN_TASKS = 8

# Cap on the task count used to compute the fair share. Bounds the sample and slice table sizes.
_MAX_SHARES = 8192


@dataclass(frozen=True)
class KeyLoad:
    """Skew statistics for the key hash buckets that exceed one task's fair share of the rows.

    `heavy` maps each such bucket to its row count, so it has fewer entries than there are tasks.
    """

    bucket: Column
    heavy: dict[int, int]
    tasks: int
    fair_share: float

    def slice_rows(self, slices_per_task: int = SLICES_PER_TASK) -> int:
        """Return the target number of rows per hot-key slice."""
        return max(1, math.ceil(self.fair_share / slices_per_task))


def is_small_input(df: DataFrame) -> bool:
    """Return whether the source data of `df` easily fits in a single task."""
    threshold = int_setting(
        df.sparkSession, MIN_INPUT_BYTES_SETTING, DEFAULT_MIN_INPUT_BYTES
    )
    return input_bytes(df) < threshold


def measure_key_load(df: DataFrame, keys: Sequence[str]) -> KeyLoad:
    """Measure skew by counting rows in a fixed number of hash buckets, in one pre-aggregated pass."""
    spark = df.sparkSession
    num_partitions = max(
        int_setting(spark, "spark.sql.shuffle.partitions", 200), _MIN_TASKS
    )
    min_hot_rows = max(
        int_setting(spark, MIN_HOT_ROWS_SETTING, DEFAULT_MIN_HOT_ROWS), 1
    )
    num_buckets = min(num_partitions, _MAX_SHARES) * _BUCKETS_PER_TASK
    bucket = F.pmod(F.xxhash64(*keys), F.lit(num_buckets)) if keys else F.lit(0)
    bucket_counts = dict(df.groupBy(bucket.alias("_bucket")).count().collect())

    # Small inputs do not justify using all the tasks of a large cluster.
    total_rows = sum(bucket_counts.values())
    num_tasks = min(num_partitions, max(_MIN_TASKS, total_rows // min_hot_rows))
    fair_share = total_rows / min(num_tasks, _MAX_SHARES)
    heavy_buckets = {
        bucket_id: count
        for bucket_id, count in bucket_counts.items()
        if count > max(fair_share, min_hot_rows)
    }
    return KeyLoad(bucket, heavy_buckets, num_tasks, fair_share)
