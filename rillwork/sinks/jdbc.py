"""JDBC sink for tables in a relational database.

Spark's JDBC writer commits each partition separately, so it only provides at-least-once delivery.
For stronger guarantees, executors write to staging tables. A single transaction then copies the
rows to the target tables inside the database and records the batch in a batch log table.
"""

import uuid
from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import IntegralType

from rillwork.plans.scratch import materialize
from rillwork.sinks.store import (
    DEFAULT_RETRIES,
    BatchId,
    WriteMode,
    Store,
    Table,
    Write,
)
from rillwork.sources.bounded import empty_dataframe

BATCH_LOG_TABLE = Table(
    "rillwork_batches", "writer string, batch_no bigint", key=["writer"]
)

# Spark JDBC options: rows per round trip and connections per table.
DEFAULT_OPTIONS = {"batchsize": "1000", "fetchsize": "1000", "numPartitions": "8"}
OPTIONS_PREFIX = "spark.rillwork.jdbc."

_JDBC_PACKAGE = "org.apache.spark.sql.execution.datasources.jdbc"

# Comparing a CLOB or inserting it into a VARCHAR column requires a cast to at most this length.
_MAX_VARCHAR_LENGTH = 32_672

# Maps each staging table name to its write.
StagedTables = dict[str, Write]


class JdbcStore(Store):
    """A store backed by a JDBC database.

    Spark JDBC options, including credentials, come from `options` or from session settings
    such as `spark.rillwork.jdbc.user`.

    Missing tables are created with Spark's default column types. Create a table in advance to
    set a primary key, column lengths or defaults. Key comparison follows the database's rules.
    """

    def __init__(
        self,
        spark: SparkSession,
        url: str,
        retries: int = DEFAULT_RETRIES,
        options: Mapping[str, str] | None = None,
    ):
        super().__init__(spark, retries)
        session_options = {
            name.removeprefix(OPTIONS_PREFIX): value
            for name, value in spark.conf.getAll.items()
            if name.startswith(OPTIONS_PREFIX)
        }
        self._options = {
            **DEFAULT_OPTIONS,
            **session_options,
            **(options or {}),
            "url": url,
        }
        self._existing: set[str] = set()

    def execute(self, *statements: str) -> None:
        """Execute SQL statements, such as DDL, in a single transaction."""
        with self._transaction() as database:
            for statement in statements:
                database.update(statement)

    def read(self, table: Table) -> DataFrame:
        self._create_if_missing(table)
        options = {**self._options, **self._key_ranges(table), "dbtable": table.name}
        df = self.spark.read.load(format="jdbc", **options)
        return df.select(
            *[df[f.name].cast(f.dataType).alias(f.name) for f in table.schema]
        )

    def holds(self, batch: BatchId) -> bool:
        self._create_if_missing(
            BATCH_LOG_TABLE, createTableColumnTypes="writer VARCHAR(200)"
        )
        with self._transaction() as database:
            writer_col, batch_col = map(database.quoted, BATCH_LOG_TABLE.schema.names)
            query = f"SELECT COUNT(*) FROM {BATCH_LOG_TABLE.name} WHERE {writer_col} = ? AND {batch_col} >= ?"
            return database.integers(query, *batch)[0] > 0

    def stage(self, writes: Sequence[Write]) -> StagedTables:
        staged: StagedTables = {}
        try:
            for write in writes:
                self._create_if_missing(write.table)
                name = f"rillwork_stage_{uuid.uuid4().hex[:15]}"
                self._save(
                    empty_dataframe(self.spark, write.rows.schema),
                    name,
                    "errorifexists",
                )
                staged[name] = write
                self._fill_once(name, write.rows)
        except Exception:
            self.release(staged)
            raise
        return staged

    def publish(self, staged: StagedTables, batch: BatchId | None) -> None:
        with self._transaction() as database:
            if batch:
                writer_col, batch_col = map(
                    database.quoted, BATCH_LOG_TABLE.schema.names
                )
                database.update(
                    f"DELETE FROM {BATCH_LOG_TABLE.name} WHERE {writer_col} = ?",
                    batch.writer,
                )
                insert_sql = f"INSERT INTO {BATCH_LOG_TABLE.name} ({writer_col}, {batch_col}) VALUES (?, ?)"
                database.update(insert_sql, *batch)
            for name, write in staged.items():
                for statement in _build_publish_statements(database, name, write):
                    database.update(statement)

    def release(self, staged: StagedTables) -> None:
        self.execute(*(f"DROP TABLE {name}" for name in staged))

    def _apply(self, writes: Sequence[Write], batch: BatchId | None) -> None:
        if batch or any(write.mode is not WriteMode.APPEND for write in writes):
            super()._apply(writes, batch)
            return
        # Appends without a batch ID only need at-least-once delivery, so skip staging.
        for write in writes:
            self._create_if_missing(write.table)
            self._save(write.rows, write.table.name, "append")

    def _fill_once(self, name: str, rows: DataFrame) -> None:
        """Load a staging table, and fail if a re-executed task wrote duplicate rows."""
        rows = materialize(rows)
        self._save(rows, name, "append")
        with self._transaction() as database:
            [staged_count] = database.integers(f"SELECT COUNT(*) FROM {name}")
        if staged_count != rows.count():
            raise OSError(f"a repeated task left extra rows in {name}")

    def _save(self, rows: DataFrame, name: str, mode: str, **options: str) -> None:
        rows.write.save(
            format="jdbc", mode=mode, dbtable=name, **self._options, **options
        )

    def _create_if_missing(self, table: Table, **options: str) -> None:
        if table.name not in self._existing:
            self._save(
                empty_dataframe(self.spark, table.schema),
                table.name,
                "ignore",
                **options,
            )
            self._existing.add(table.name)

    def _key_ranges(self, table: Table) -> dict[str, Any]:
        """Return JDBC options for a parallel read, range-partitioned on an integer column."""
        names = [*table.key, *table.schema.names]
        name = next(
            (n for n in names if isinstance(table.schema[n].dataType, IntegralType)),
            None,
        )
        if name is None:
            return {}
        with self._transaction() as database:
            column = database.quoted(name)
            low, high = database.integers(
                f"SELECT MIN({column}), MAX({column}) FROM {table.name}"
            )
        return {"partitionColumn": name, "lowerBound": low, "upperBound": high}

    @contextmanager
    def _transaction(self) -> Iterator["_Database"]:
        """Connect through Spark's JDBC dialect. Commit on success and roll back on error."""
        jvm, url = self.spark._jvm, self._options["url"]
        settings = jvm.PythonUtils.toScalaMap(self._options)
        options = getattr(jvm, f"{_JDBC_PACKAGE}.JDBCOptions")(
            url, BATCH_LOG_TABLE.name, settings
        )
        dialect = getattr(jvm, "org.apache.spark.sql.jdbc.JdbcDialects").get(url)
        connection = dialect.createConnectionFactory(options).apply(-1)
        try:
            connection.setAutoCommit(False)
            yield _Database(connection)
            connection.commit()
        except BaseException:
            connection.rollback()
            raise
        finally:
            connection.close()


class _Database:
    """A JDBC connection wrapper for control statements. Table data never passes through it."""

    def __init__(self, connection: Any):
        self._connection = connection
        self._quote = connection.getMetaData().getIdentifierQuoteString().strip()

    def quoted(self, name: str) -> str:
        return f"{self._quote}{name}{self._quote}"

    def update(self, sql: str, *parameters: Any) -> None:
        self._prepared(sql, parameters).executeUpdate()

    def integers(self, sql: str, *parameters: Any) -> list[int]:
        """Return the single row of an aggregate query as integers, with nulls as 0."""
        result = self._prepared(sql, parameters).executeQuery()
        result.next()
        return [
            result.getLong(i + 1) for i in range(result.getMetaData().getColumnCount())
        ]

    def clob_columns(self, table: str) -> set[str]:
        meta = (
            self._prepared(f"SELECT * FROM {table} WHERE 1 = 0")
            .executeQuery()
            .getMetaData()
        )
        indices = range(1, meta.getColumnCount() + 1)
        return {
            meta.getColumnName(i)
            for i in indices
            if meta.getColumnTypeName(i) == "CLOB"
        }

    def longest(self, table: str, name: str) -> int:
        return self.integers(f"SELECT MAX(LENGTH({self.quoted(name)})) FROM {table}")[0]

    def _prepared(self, sql: str, parameters: Sequence[Any] = ()) -> Any:
        statement = self._connection.prepareStatement(sql)
        for position, value in enumerate(parameters, start=1):
            statement.setObject(position, value)
        return statement


def _build_publish_statements(
    database: _Database, staging: str, write: Write
) -> list[str]:
    """Build the standard SQL statements that apply a staging table's rows to the target table."""
    target = write.table.name
    columns = write.rows.columns
    staging_clobs = database.clob_columns(staging)
    target_clobs = database.clob_columns(target)

    def build_value_expr(name: str) -> str:
        column = f"{staging}.{database.quoted(name)}"
        if name not in staging_clobs - target_clobs:
            return column
        if database.longest(staging, name) > _MAX_VARCHAR_LENGTH:
            raise ValueError(f"a text is too long for the column {name} of {target}")
        return f"CAST({column} AS VARCHAR({_MAX_VARCHAR_LENGTH}))"

    def build_key_predicate(name: str) -> str:
        staging_col, target_col = (
            f"{t}.{database.quoted(name)}" for t in (staging, target)
        )
        if name in target_clobs:
            return _clob_equality_sql(
                target_col, staging_col, database.longest(staging, name)
            )
        return f"{target_col} = {build_value_expr(name)}"

    keys_match = " AND ".join(map(build_key_predicate, write.table.key))
    insert_sql = (
        f"INSERT INTO {target} ({', '.join(map(database.quoted, columns))}) "
        f"SELECT {', '.join(map(build_value_expr, columns))} FROM {staging}"
    )
    return {
        WriteMode.APPEND: [insert_sql],
        WriteMode.INSERT_NEW: [
            f"{insert_sql} WHERE NOT EXISTS (SELECT 1 FROM {target} WHERE {keys_match})"
        ],
        WriteMode.UPSERT: [
            f"DELETE FROM {target} WHERE EXISTS (SELECT 1 FROM {staging} WHERE {keys_match})",
            insert_sql,
        ],
        WriteMode.REPLACE: [f"DELETE FROM {target}", insert_sql],
    }[write.mode]


def _clob_equality_sql(left: str, right: str, max_length: int) -> str:
    """Build a SQL predicate that compares two CLOBs of any length in VARCHAR-sized chunks."""

    def build_chunk_expr(column: str, start: int) -> str:
        chunk = f"CAST(SUBSTR({column}, {start}) AS VARCHAR({_MAX_VARCHAR_LENGTH}))"
        return f"CASE WHEN LENGTH({column}) >= {start} THEN {chunk} ELSE '' END"

    offsets = range(1, max_length + 1, _MAX_VARCHAR_LENGTH)
    predicates = [
        f"{build_chunk_expr(left, i)} = {build_chunk_expr(right, i)}" for i in offsets
    ]
    return " AND ".join([f"LENGTH({left}) = LENGTH({right})", *predicates])
