"""Skew-resistant joins that check size estimates before broadcasting."""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rillwork.functions.expressions import quoted
from rillwork.plans.inspection import estimated_bytes
from rillwork.plans.skew import is_small_input, measure_key_load
from rillwork.session import int_setting

# Maximum estimated size of a lookup table to broadcast to the executors.
MAX_BROADCAST_BYTES_SETTING = "spark.rillwork.skew.maxBroadcastBytes"
DEFAULT_MAX_BROADCAST_BYTES = 10 * 2**20


def fits_broadcast(df: DataFrame) -> bool:
    """Return whether Spark's size estimate for `df` is within the broadcast threshold."""
    threshold = int_setting(
        df.sparkSession, MAX_BROADCAST_BYTES_SETTING, DEFAULT_MAX_BROADCAST_BYTES
    )
    return estimated_bytes(df) <= threshold


def lookup_join(
    df: DataFrame, lookup_df: DataFrame, join_keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join a potentially skewed DataFrame to a lookup table with few rows per key.

    A small lookup table is broadcast. Otherwise hot keys are salted, and only the lookup
    rows in their hash buckets are replicated. `how` is "inner" or "left".
    """
    join_keys = list(join_keys)
    if any(dict(df.dtypes)[key] != dict(lookup_df.dtypes)[key] for key in join_keys):
        raise TypeError(
            "both sides need the same key types, or equal keys would hash apart"
        )
    if fits_broadcast(lookup_df):
        return df.join(F.broadcast(lookup_df), join_keys, how)
    key_load = None if is_small_input(df) else measure_key_load(df, join_keys)
    if not (key_load and key_load.heavy):
        return df.join(lookup_df, join_keys, how)

    map_entries = (
        f"{bucket}L, {math.ceil(n / key_load.slice_rows())}"
        for bucket, n in key_load.heavy.items()
    )
    num_salts = F.coalesce(
        F.try_element_at(F.expr(f"map({', '.join(map_entries)})"), key_load.bucket),
        F.lit(1),
    )
    # Hash the row for a deterministic salt, so a retried task sends it to the same partition.
    salted_df = df.withColumn("_salt", F.pmod(F.hash(*df.columns), num_salts))
    replicated_df = lookup_df.withColumn(
        "_salt", F.explode(F.sequence(F.lit(0), num_salts - 1))
    )
    return salted_df.join(replicated_df, [*join_keys, "_salt"], how).drop("_salt")


def semi_join(
    left_df: DataFrame, right_df: DataFrame, join_keys: Sequence[str]
) -> DataFrame:
    """Return the rows of `left_df` whose key is in `right_df`, using null-safe equality."""
    return _filter_by_keys(
        left_df, right_df.select(*join_keys).distinct(), join_keys, "semi"
    )


def anti_join(
    left_df: DataFrame, right_df: DataFrame, join_keys: Sequence[str]
) -> DataFrame:
    """Return the rows of `left_df` whose key is not in `right_df`. Assumes neither has hot keys.

    Spark can broadcast only the right side of an anti join. A large right side is therefore
    prefiltered to the keys of a small left side, so it is scanned but never shuffled.
    """
    if not fits_broadcast(right_df.select(*join_keys)) and fits_broadcast(
        left_df.select(*join_keys)
    ):
        right_df = _filter_by_keys(right_df, F.broadcast(left_df), join_keys, "semi")
    return _filter_by_keys(left_df, right_df, join_keys, "anti")


def _filter_by_keys(
    left_df: DataFrame, right_df: DataFrame, join_keys: Sequence[str], how: str
) -> DataFrame:
    right_keys_df = right_df.selectExpr(
        *[f"{quoted(key)} AS _key{i}" for i, key in enumerate(join_keys)]
    )
    join_condition = " AND ".join(
        f"{quoted(key)} <=> _key{i}" for i, key in enumerate(join_keys)
    )
    return left_df.join(right_keys_df, F.expr(join_condition), how)
