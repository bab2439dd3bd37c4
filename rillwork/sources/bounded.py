"""Helpers for creating in-memory bounded sources and registering temporary views."""

from collections.abc import Iterable, Sequence
from typing import Any

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from rillwork.functions.expressions import quoted


def from_records(
    spark: SparkSession,
    records: Iterable[Any],
    schema: str,
    position: str | None = None,
) -> DataFrame:
    """Create a DataFrame from scalars or tuples. `position` names an optional row number column."""
    rows = [record if isinstance(record, tuple) else (record,) for record in records]
    if position:
        rows = [(row_number, *row) for row_number, row in enumerate(rows, start=1)]
        schema = f"{quoted(position)} bigint, {schema}"
    # Using Arrow embeds the rows in the plan, so reading them does not start a Python worker.
    spark_schema = StructType.fromDDL(schema)
    structs = pa.array(map(tuple, rows), pa.struct(to_arrow_schema(spark_schema)))
    return spark.createDataFrame(pa.Table.from_struct_array(structs), spark_schema)


def sequence(
    spark: SparkSession, first: int, last: int, name: str = "value"
) -> DataFrame:
    """Create a DataFrame of the integers from `first` to `last`, inclusive."""
    return spark.range(first, last + 1).toDF(name)


def empty_dataframe(spark: SparkSession, schema: StructType | str) -> DataFrame:
    """Create an empty DataFrame that the optimizer prunes from unions and joins."""
    row_type = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    empty_df = spark.range(0).where("false")
    return empty_df.select(F.lit(None).cast(row_type).alias("row")).select("row.*")


def register_temp_view(df: DataFrame, name: str, columns: Sequence[str]) -> DataFrame:
    """Rename a batch or streaming DataFrame's columns by position and register a temp view."""
    renamed_df = df.toDF(*columns)
    renamed_df.createOrReplaceTempView(name)
    return renamed_df
