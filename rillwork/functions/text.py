"""Splitting, parsing and formatting text."""

import re
from collections.abc import Collection

from pyspark.sql import Column
from pyspark.sql import functions as F

from rillwork.functions.expressions import Expression, as_column, quoted

INTEGER_SYNTAX = r"\A[+-]?[0-9]+\z"


def split_fields(text: Expression, delimiter: str = " ") -> Column:
    """Split on a single-character `delimiter` and drop trailing empty fields.

    Leading and interior empty fields are preserved. An empty string yields one empty field, and
    a string containing only delimiters yields an empty array.
    """
    if len(delimiter) != 1:
        raise ValueError(f"the delimiter must be one character, not {delimiter!r}")
    text = as_column(text)
    trimmed = F.rtrim(text) if delimiter == " " else F.rtrim(text, F.lit(delimiter))
    only_delimiters = (trimmed == "") & (text != "")
    return F.when(only_delimiters, F.array()).otherwise(
        F.split(trimmed, re.escape(delimiter))
    )


def decode_utf8(payload: Expression) -> Column:
    """Decode bytes as UTF-8, returning null for invalid input."""
    return F.try_validate_utf8(as_column(payload).cast("string"))


def is_integer(text: Expression) -> Column:
    """Check whether the entire string is an optional sign followed by ASCII digits."""
    return as_column(text).rlike(INTEGER_SYNTAX)


def parse_strict_int(text: Expression) -> Column:
    """Parse a signed 32-bit integer. Whitespace, fractions and out-of-range values yield null."""
    return F.when(is_integer(text), as_column(text).try_cast("int"))


def composite_key(fields: str, known_columns: Collection[str]) -> Column:
    """Build a composite key from the comma-separated `fields`, appending a colon to each value.

    A null value, or a field that is not in `known_columns`, yields an empty segment.
    Colons inside values are not escaped, so key collisions are possible.
    """
    return F.expr(composite_key_sql(fields, known_columns))


def composite_key_sql(fields: str, known_columns: Collection[str]) -> str:
    """Return the `composite_key` expression as a SQL string."""
    values = [
        (
            f"coalesce(CAST({quoted(name)} AS string), '')"
            if name in known_columns
            else "''"
        )
        for name in fields.split(",")
    ]
    return "concat(" + ", ".join(f"{value}, ':'" for value in values) + ")"


def format_tuple(*fields: Expression) -> Column:
    """Format fields as `(a,b)` without escaping, rendering nulls as `null`."""
    strings = [
        F.coalesce(as_column(field).cast("string"), F.lit("null")) for field in fields
    ]
    return F.concat(F.lit("("), F.concat_ws(",", *strings), F.lit(")"))
