"""Helpers for comparing results and supplying test input to streaming jobs."""

from collections import Counter
from datetime import UTC, datetime, timedelta
from functools import partial
from itertools import count
from unittest.mock import patch

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from rillwork.sinks.folder import FolderStore
from rillwork.sinks.store import Store
from rillwork.sources.tables import SCHEMAS, table_path
from rillwork.streaming.state import State

START = datetime(2024, 2, 28, 22, tzinfo=UTC)


def at(seconds):
    """Return the timestamp `seconds` after START, which is aligned to the hour."""
    return START + timedelta(seconds=seconds)


def collect_tuples(result):
    """Collect a DataFrame or Arrow table as tuples, rounding floats to six decimal places."""
    table = result if isinstance(result, pa.Table) else result.toArrow()
    rows = zip(*(column.to_pylist() for column in table.columns))
    return [
        tuple(round(v, 6) if isinstance(v, float) else v for v in row) for row in rows
    ]


def assert_rows(result, expected):
    """Assert that a result has exactly the expected rows, in any order."""
    actual_counts = Counter(collect_tuples(result))
    expected_counts = Counter(expected)
    extra = list((actual_counts - expected_counts).elements())
    missing = list((expected_counts - actual_counts).elements())
    assert not extra and not missing, f"extra: {extra[:5]}, missing: {missing[:5]}"


def run_sql(data_dir, sql, tables=SCHEMAS):
    """Run a DuckDB query against the Parquet tables in `data_dir`."""
    with duckdb.connect() as connection:
        connection.sql("SET TimeZone = 'UTC'")
        for name in tables:
            connection.read_parquet(table_path(data_dir, name)).create_view(name)
        return connection.sql(sql).to_arrow_table()


def write_parquet(path, table_name, rows):
    """Write tuples as a Parquet file with the declared schema of a table."""
    row_type = pa.struct(to_arrow_schema(StructType.fromDDL(SCHEMAS[table_name])))
    pq.write_table(pa.Table.from_struct_array(pa.array(rows, row_type)), path)


def read_state(spark, stream, name):
    """Read a state table from a stream fixture's progress directory."""
    return State(FolderStore(spark, f"{stream.progress}/state")).read(name)


def crash(job, after_commit):
    """Run a job and inject a failure before or just after its next commit is published."""
    publish = job.output.publish

    def failing_publish(staged, batch):
        if after_commit:
            publish(staged, batch)
        raise RuntimeError("planned crash")

    # Database sinks write plain appends directly, so force those through staging and publishing too.
    with patch.multiple(
        job.output, publish=failing_publish, _apply=partial(Store._apply, job.output)
    ):
        with pytest.raises(StreamingQueryException, match="planned crash"):
            job.catch_up()


class StreamFixture:
    """The input, output and progress directories of one streaming job."""

    def __init__(self, base_dir, table_name):
        self.inbox = base_dir / "inbox"
        self.inbox.mkdir(parents=True)
        self.output = str(base_dir / "output")
        self.progress = str(base_dir / "progress")
        self.locations = (str(self.inbox), self.output, self.progress)
        self._table_name = table_name
        self._numbers = count()

    def add(self, *rows):
        """Add an input file atomically by writing it under a hidden name and then renaming it."""
        name = f"{next(self._numbers)}.parquet"
        write_parquet(self.inbox / f".{name}", self._table_name, list(rows))
        (self.inbox / f".{name}").rename(self.inbox / name)

    def run(self, build_job, *batches):
        """Process the batches in order, each with a new job instance, and return the last job."""
        for batch in batches:
            self.add(*batch)
            job = build_job(*self.locations)
            job.catch_up()
        return job
