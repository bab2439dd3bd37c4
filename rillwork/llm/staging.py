"""Materialize intermediate results to shared storage so that they survive executor loss."""

from collections.abc import Callable, Sequence
from contextlib import AbstractContextManager
from functools import wraps

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rillwork.plans.scratch import (
    materialize_as_table,
    create_scratch_folder,
    scratch_scope,
)
from rillwork.session import using_settings


def skew_join_settings(spark: SparkSession) -> AbstractContextManager[None]:
    """Enable AQE skew join handling and eager shuffle cleanup for actions in a `with` block."""
    config_keys = [
        "spark.sql.adaptive.enabled",
        "spark.sql.adaptive.skewJoin.enabled",
        "spark.sql.adaptive.forceOptimizeSkewedJoin",
        "spark.sql.classic.shuffleDependency.fileCleanup.enabled",
    ]
    return using_settings(spark, dict.fromkeys(config_keys, "true"))


def stored(df: DataFrame) -> DataFrame:
    """Materialize a DataFrame as a scratch table to truncate lineage and get size statistics."""
    with skew_join_settings(df.sparkSession):
        return materialize_as_table(df)


def stores_result(operator: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """Decorate a transformation to materialize its result and clean up its intermediate tables."""

    @wraps(operator)
    def wrapper(df: DataFrame, *args, **kwargs) -> DataFrame:
        spark = df.sparkSession
        path = f"{create_scratch_folder(spark, 'result')}/rows"
        with scratch_scope(), skew_join_settings(spark):
            result = operator(df, *args, **kwargs)
            result.write.parquet(path)
        return spark.read.schema(result.schema).parquet(path)

    return wrapper


def shuffle_join(
    df: DataFrame, lookup: DataFrame, join_keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Sort-merge join with a lookup table that has one row per key.

    The lookup table grows with the corpus, so it is never broadcast. Under `skew_join_settings`,
    rows with a skewed key are split across multiple tasks.
    """
    return df.join(lookup.hint("merge"), list(join_keys), how)


def filter_multi_value_groups(
    df: DataFrame, group_keys: Sequence[str], column: str
) -> DataFrame:
    """Keep rows whose group has multiple distinct values of `column`. Handles skewed groups."""
    group_flags = df.groupBy(*group_keys).agg(
        (F.min(column) < F.max(column)).alias("mixed")
    )
    return shuffle_join(
        df, stored(group_flags.where("mixed").select(*group_keys)), group_keys
    )
