"""Helpers for expressions given as either a Column or a SQL string."""

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

Expression = Column | str


def as_column(expression: Expression) -> Column:
    """Parse a string as a SQL expression, or return a Column unchanged."""
    return F.expr(expression) if isinstance(expression, str) else expression


def quoted(name: str) -> str:
    """Quote a column name for use as a SQL identifier."""
    return "`" + name.replace("`", "``") + "`"


def quoted_list(names: Iterable[str]) -> str:
    """Quote column names and join them with commas."""
    return ", ".join(quoted(name) for name in names)
