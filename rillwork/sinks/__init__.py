"""Sinks that write each batch atomically to tables in a folder or a database."""

from pyspark.sql import SparkSession

from rillwork.sinks.folder import FolderStore
from rillwork.sinks.jdbc import JdbcStore
from rillwork.sinks.store import DEFAULT_RETRIES, Store

# A job's output target: a folder path, a JDBC URL, or an existing store.
Target = str | Store


def open_store(
    spark: SparkSession, target: Target, retries: int = DEFAULT_RETRIES
) -> Store:
    """Open the store at `target`. Failed writes are retried up to `retries` times."""
    if isinstance(target, Store):
        return target
    store_cls = JdbcStore if target.startswith("jdbc:") else FolderStore
    return store_cls(spark, target, retries=retries)
