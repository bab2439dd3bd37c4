"""Replay of a stored table through a streaming job, for backfills and testing."""

import math
from dataclasses import replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rillwork.functions.times import Clock
from rillwork.plans.files import SharedPath
from rillwork.plans.inspection import input_bytes
from rillwork.plans.scratch import create_scratch_folder
from rillwork.session import int_setting
from rillwork.sinks.store import Store
from rillwork.streaming.job import StreamJob

# Target size of each delivery in stored bytes, and the minimum number of deliveries.
DELIVERY_BYTES_SETTING = "spark.rillwork.replay.deliveryBytes"
DEFAULT_DELIVERY_BYTES_PER_CORE = 256 * 2**20
MIN_DELIVERIES_SETTING = "spark.rillwork.replay.minDeliveries"
DEFAULT_MIN_DELIVERIES = 2

_MAX_DELIVERIES = 256


class Replay:
    """Delivers a table to `inbox` in parts, and provides `output` and `progress` directories.

    If `order_by` names a timestamp or integer column, the table is range-partitioned on it.
    If `text` is set, the rows must have a single string column and are written as text lines.
    """

    def __init__(
        self, rows: DataFrame, order_by: str | None = None, text: bool = False
    ):
        self._spark = rows.sparkSession
        self._root = SharedPath(
            self._spark, create_scratch_folder(self._spark, "replay")
        )
        self.inbox, self.output, self.progress = (
            str(self._root / name) for name in ("inbox", "output", "progress")
        )
        self._deliveries = _count_deliveries(rows)
        self._delivered = 0
        parts_df = rows.withColumn(
            "_part", _part_number(rows, order_by, self._deliveries)
        )
        file_format = "text" if text else "parquet"
        parts_df.write.save(str(self._root / "parts"), file_format, partitionBy="_part")
        (self._root / "inbox").make_folder()

    @property
    def locations(self) -> tuple[str, str, str]:
        """The input, output and progress locations, in the order that jobs take them."""
        return self.inbox, self.output, self.progress

    def parts(self) -> list[str]:
        """Return the directories of the undelivered parts, in order."""
        part_dirs = (
            self._root / "parts" / f"_part={index}" for index in range(self._deliveries)
        )
        return [str(part_dir) for part_dir in part_dirs if part_dir.exists()]

    def deliver(self, part_dir: str) -> None:
        """Move a part into the inbox, making all of its files visible to the job at once."""
        self._delivered += 1
        target_dir = self._root / "inbox" / f"delivery-{self._delivered:05d}"
        SharedPath(self._spark, part_dir).rename_to(target_dir)

    def run(self, job: StreamJob) -> Store:
        """Run the job once per delivery, resuming from its checkpoint each time, then finish it."""
        part_dirs = self.parts()
        for part_dir in part_dirs:
            self.deliver(part_dir)
            self.resume(job, is_last=part_dir == part_dirs[-1])
        return job.output

    def resume(self, job: StreamJob, is_last: bool) -> None:
        """Process the available input with a new job instance that has only persisted state."""
        restarted_job = replace(job)
        if is_last:
            restarted_job.finish()
        else:
            restarted_job.catch_up()


def _count_deliveries(rows: DataFrame) -> int:
    spark = rows.sparkSession
    default_bytes = (
        DEFAULT_DELIVERY_BYTES_PER_CORE * spark.sparkContext.defaultParallelism
    )
    delivery_bytes = int_setting(spark, DELIVERY_BYTES_SETTING, default_bytes)
    min_deliveries = int_setting(spark, MIN_DELIVERIES_SETTING, DEFAULT_MIN_DELIVERIES)
    total_bytes = input_bytes(rows) if rows.inputFiles() else 0
    return max(
        min_deliveries, min(math.ceil(total_bytes / delivery_bytes), _MAX_DELIVERIES)
    )


def _part_number(rows: DataFrame, order_by: str | None, num_parts: int) -> Column:
    if order_by is None:
        return F.floor(F.rand(seed=0) * num_parts)
    ticks = Clock.of(rows, order_by).ticks()
    quantiles = [index / num_parts for index in range(1, num_parts + 1)]
    upper_bounds = rows.agg(
        F.percentile_approx(ticks, quantiles, 10 * _MAX_DELIVERIES)
    ).first()[0]
    part_expr = F.when(ticks.isNull(), 0)
    for index, upper_bound in enumerate((upper_bounds or [])[:-1]):
        part_expr = part_expr.when(ticks <= upper_bound, index)
    return part_expr.otherwise(num_parts - 1)
