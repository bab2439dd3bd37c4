"""Catalog validation rules: a non-null key and text fields within the length limit."""

from pyspark.sql import DataFrame

MAX_TEXT_LENGTH = 100
BOOK_FIELDS = ["title", "authors", "pub_year"]

# Maps each error name to its failure condition and the length expression to report.
VALIDATION_CHECKS = {
    "null_id": ("book_id IS NULL", "int(NULL)"),
    "title_too_long": (f"length(title) > {MAX_TEXT_LENGTH}", "length(title)"),
    "authors_too_long": (f"length(authors) > {MAX_TEXT_LENGTH}", "length(authors)"),
}
IS_INVALID = (
    f"({' OR '.join(condition for condition, _ in VALIDATION_CHECKS.values())}) IS TRUE"
)
IS_VALID = f"NOT ({IS_INVALID})"


def list_validation_errors(feed: DataFrame) -> DataFrame:
    """Return one row per feed record and `problem`, with `actual_length` for length violations."""
    structs = ", ".join(
        f"struct(if({condition}, '{name}', NULL) AS problem, {length_expr} AS actual_length)"
        for name, (condition, length_expr) in VALIDATION_CHECKS.items()
    )
    checked = feed.where(IS_INVALID).selectExpr(
        "feed_id", "book_id", f"inline(array({structs}))"
    )
    errors = checked.where("problem IS NOT NULL")
    return errors.select("feed_id", "problem", "book_id", "actual_length").distinct()
