"""Per-record detection of late data.

Spark's watermark advances only between micro-batches, so which records it drops depends on batch
boundaries. A high-water mark that is updated with every record gives deterministic results.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rillwork.functions.numbers import MAX_LONG
from rillwork.functions.times import Clock
from rillwork.plans.timeline import Timeline


def with_lateness(
    df: DataFrame,
    arrival_col: str,
    time_col: str,
    keys: Sequence[str] = (),
    opening_mark: int | Column | None = None,
) -> DataFrame:
    """Add `high_mark`, the max event time of earlier arrivals, and `late_by`, the lag behind it.

    Both are in ticks of the time column. `late_by` is 0 if a record is on time or its time is
    null. With `keys`, the high-water mark is tracked per key. Duplicate records count once.
    """
    ticks = Clock.of(df, time_col).ticks()
    marked_df = Timeline.of(df, keys, [arrival_col]).max_before(high_mark=ticks).rows
    if opening_mark is not None:
        marked_df = marked_df.withColumn(
            "high_mark", F.greatest("high_mark", F.lit(opening_mark))
        )
    delay = F.coalesce(F.try_subtract("high_mark", ticks), F.lit(MAX_LONG))
    return marked_df.withColumn(
        "late_by", F.when(ticks < F.col("high_mark"), delay).otherwise(0)
    )
