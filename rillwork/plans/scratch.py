"""Intermediate results, kept in shared storage so that they survive executor loss."""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import ExitStack, contextmanager
from contextvars import ContextVar

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession

from rillwork.plans.files import OwnedFolder, SharedPath
from rillwork.session import is_single_machine

_current_scope: ContextVar[ExitStack | None] = ContextVar("scratch_scope", default=None)


def shared_folder(spark: SparkSession) -> str:
    """Return the folder named by `spark.checkpoint.dir`.

    Only a session that runs on one machine falls back on a temporary folder.
    """
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if not checkpoint_dir:
        if not is_single_machine(spark):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="rillwork-")
        OwnedFolder(spark, checkpoint_dir).remove_on_exit()
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir


def create_scratch_folder(spark: SparkSession, label: str) -> str:
    """Create an empty scratch folder under the shared folder.

    It is deleted when the enclosing `scratch_scope` exits, or on application exit if there is none.
    """
    path = (
        SharedPath(spark, shared_folder(spark)) / f"rillwork-{label}-{uuid.uuid4().hex}"
    )
    folder = OwnedFolder.create(path)
    if (scope := _current_scope.get()) is None:
        folder.remove_on_exit()
    else:
        scope.callback(folder.remove)
    return str(folder)


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Delete the scratch folders created inside the `with` block when it exits."""
    with ExitStack() as scope:
        scope.callback(_current_scope.reset, _current_scope.set(scope))
        yield


def persist_to_disk(rows: DataFrame) -> DataFrame:
    """Lazily cache `rows` on the executors' disks for reuse.

    Unlike a checkpoint, the cache is compressed and columnar, and lost partitions are
    recomputed. It has the same lifetime as a folder from `create_scratch_folder`.
    """
    if (scope := _current_scope.get()) is not None:
        scope.callback(rows.unpersist)
    return rows.persist(StorageLevel.DISK_ONLY)


def materialize(rows: DataFrame) -> DataFrame:
    """Materialize `rows` for reuse with a reliable checkpoint."""
    shared_folder(rows.sparkSession)
    return rows.checkpoint()


def materialize_as_table(rows: DataFrame, partition_by: str | None = None) -> DataFrame:
    """Materialize `rows` as a Parquet table, optionally partitioned by `partition_by`.

    Unlike a checkpoint, the table supports pruning and has accurate size statistics. Iterative
    jobs need this because the size estimate of a repeated self-join is squared on every pass.
    """
    path = f"{create_scratch_folder(rows.sparkSession, 'table')}/rows"
    output_df = rows.hint("rebalance", partition_by) if partition_by else rows
    output_df.write.parquet(path, partitionBy=partition_by)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)
