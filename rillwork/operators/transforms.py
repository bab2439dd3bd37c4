"""Row-level transforms. All except the per-key deduplications also support streaming."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rillwork.functions.expressions import Expression, as_column
from rillwork.functions.text import split_fields


def map_records(
    df: DataFrame,
    predicate: Expression,
    key: Mapping[str, Expression],
    mapper: Mapping[str, Expression],
) -> DataFrame:
    """Filter rows by `predicate`, then add the columns defined in `key` and `mapper`.

    Any expression is supported, including pandas UDF calls.
    """
    new_columns = {name: as_column(value) for name, value in {**key, **mapper}.items()}
    return df.where(as_column(predicate)).withColumns(new_columns)


def flat_map(
    df: DataFrame, array_expr: Expression, name: str, position_col: str
) -> DataFrame:
    """Explode `array_expr` into one row per element, with its 1-based position."""
    exploded_df = df.select(
        "*", F.posexplode(as_column(array_expr)).alias(position_col, name)
    )
    return exploded_df.withColumn(position_col, F.col(position_col) + 1)


def tokenize(lines_df: DataFrame, text_col: str = "line_text") -> DataFrame:
    """Split each line into one row per `word`, with its position in the line as `word_no`."""
    return flat_map(lines_df, split_fields(F.col(text_col)), "word", "word_no").drop(
        text_col
    )


def route(
    df: DataFrame, branches: Mapping[str, Expression], otherwise: str
) -> DataFrame:
    """Add a `branch` column naming the first matching branch, defaulting to `otherwise`.

    Unlike a filter and its negation, this does not drop rows whose condition is null.
    """
    cases = [F.when(as_column(condition), name) for name, condition in branches.items()]
    return df.withColumn("branch", F.coalesce(*cases, F.lit(otherwise)))


def first_per_key(
    df: DataFrame, keys: Sequence[str], order_cols: Sequence[str]
) -> DataFrame:
    """Keep each key's first row by `order_cols`. Hot keys are reduced before the shuffle."""
    first_row = F.min_by(F.struct("*"), F.struct(*order_cols)).alias("_picked")
    return df.groupBy(*keys).agg(first_row).select("_picked.*")


def last_per_key(
    df: DataFrame, keys: Sequence[str], order_cols: Sequence[str]
) -> DataFrame:
    """Keep each key's last row by `order_cols`. Hot keys are reduced before the shuffle."""
    last_row = F.max_by(F.struct("*"), F.struct(*order_cols)).alias("_picked")
    return df.groupBy(*keys).agg(last_row).select("_picked.*")
