"""Output table definitions, write operations, and the store interface and its guarantees."""

import logging
import time
from abc import ABC, abstractmethod
from collections.abc import Sequence
from dataclasses import dataclass
from enum import Enum
from functools import cached_property
from typing import Any, NamedTuple

from py4j.protocol import Py4JJavaError
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.types import StructType

from rillwork.functions.expressions import quoted

DEFAULT_RETRIES = 3

# File system, database and task failures. Query and data errors, such as an overflow, raise
# other exception types and are not worth retrying.
_TRANSIENT_ERRORS = (OSError, Py4JJavaError)
_INITIAL_BACKOFF_SECONDS = 0.2

_log = logging.getLogger(__name__)


class WriteMode(Enum):
    """How incoming rows are combined with a table's existing rows."""

    APPEND = "append"
    INSERT_NEW = "insert_new"
    UPSERT = "upsert"
    REPLACE = "replace"


class BatchId(NamedTuple):
    """A batch identifier used to detect replays. Numbers increase monotonically per writer."""

    writer: str
    number: int


@dataclass(frozen=True)
class Table:
    """An output table definition. With `text=True`, a folder store writes it as text files.

    Input columns are matched by name and cast to the declared types. Missing columns take the
    database's defaults. Keyed writes require input rows with unique keys.
    """

    name: str
    columns: str | StructType
    key: Sequence[str] = ()
    text: bool = False

    @cached_property
    def schema(self) -> StructType:
        """The declared schema."""
        return (
            StructType.fromDDL(self.columns)
            if isinstance(self.columns, str)
            else self.columns
        )

    def named(self, name: str) -> "Table":
        """Return a copy of this table definition with a different name."""
        return Table(name, self.columns, self.key, self.text)

    def append(self, rows: DataFrame, retain: Column | None = None) -> "Write":
        """Return a write that appends all rows."""
        return self._write(WriteMode.APPEND, rows, retain)

    def insert_new(self, rows: DataFrame) -> "Write":
        """Return a write that inserts rows with new keys and leaves existing rows unchanged."""
        return self._write(WriteMode.INSERT_NEW, rows)

    def upsert(self, rows: DataFrame, retain: Column | None = None) -> "Write":
        """Return a write that inserts rows, replacing existing rows with the same key."""
        return self._write(WriteMode.UPSERT, rows, retain)

    def replace(self, rows: DataFrame) -> "Write":
        """Return a write that overwrites the entire table."""
        return self._write(WriteMode.REPLACE, rows)

    def _write(
        self, mode: WriteMode, rows: DataFrame, retain: Column | None = None
    ) -> "Write":
        if mode in (WriteMode.INSERT_NEW, WriteMode.UPSERT) and not self.key:
            raise ValueError(
                f"{mode.value} needs a key, but table {self.name} declares none"
            )
        input_types = dict(rows.dtypes)
        exprs = []
        for field in self.schema:
            name = quoted(field.name)
            target_type = field.dataType.simpleString()
            if field.name in input_types:
                types_match = input_types[field.name] == target_type
                exprs.append(
                    name if types_match else f"CAST({name} AS {target_type}) AS {name}"
                )
        return Write(self, mode, rows.selectExpr(*exprs), retain)


@dataclass(frozen=True)
class Write:
    """A write to one table. The store may purge rows that do not satisfy `retain` at any time."""

    table: Table
    mode: WriteMode
    rows: DataFrame
    retain: Column | None = None


class Store(ABC):
    """A set of tables whose writes are committed together.

    Executors stage rows in parallel, invisible to readers; one atomic step then publishes them.
    """

    def __init__(self, spark: SparkSession, retries: int = DEFAULT_RETRIES):
        self.spark = spark
        self.retries = retries

    def commit(self, writes: Sequence[Write], batch: BatchId | None = None) -> None:
        """Apply the writes (at most one per table), retrying transient errors with backoff.

        With a `batch` ID, commits are idempotent and the writes take effect exactly once.
        Without one, they take effect at least once.
        """
        for attempt in range(self.retries + 1):
            try:
                if not (batch and self.holds(batch)):
                    self._apply(writes, batch)
                return
            except _TRANSIENT_ERRORS as error:
                if attempt == self.retries:
                    raise
                _log.warning("write failed with %s, retrying", type(error).__name__)
                time.sleep(_INITIAL_BACKOFF_SECONDS * 2**attempt)

    def _apply(self, writes: Sequence[Write], batch: BatchId | None) -> None:
        staged = self.stage(writes)
        try:
            self.publish(staged, batch)
        finally:
            self.release(staged)

    @abstractmethod
    def read(self, table: Table) -> DataFrame:
        """Return the committed rows of a table."""

    def read_near(self, table: Table, lookup_df: DataFrame) -> DataFrame:
        """Return all committed rows whose key is in `lookup_df`. May also return other rows."""
        return self.read(table)

    @abstractmethod
    def holds(self, batch: BatchId) -> bool:
        """Return whether the batch has already been committed."""

    @abstractmethod
    def stage(self, writes: Sequence[Write]) -> Any:
        """Write the rows to a staging area that readers cannot see, and return a handle to it."""

    @abstractmethod
    def publish(self, staged: Any, batch: BatchId | None) -> None:
        """Atomically make the staged rows visible and record their batch ID."""

    @abstractmethod
    def release(self, staged: Any) -> None:
        """Clean up any resources created by `stage` that did not become part of a table."""
