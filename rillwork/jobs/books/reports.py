"""Reports on the book feed and the catalog."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rillwork.jobs.books.validation import BOOK_FIELDS, IS_VALID, list_validation_errors
from rillwork.operators.transforms import first_per_key, flat_map
from rillwork.plans.joins import lookup_join
from rillwork.sources.tables import read_table


def split_author_names(authors: Column) -> Column:
    """Split a comma-separated author list into trimmed, non-empty names."""
    return F.array_remove(
        F.transform(F.split(authors, ","), lambda name: F.trim(name)), ""
    )


def book_author_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode the catalog into one row per book and listed author."""
    catalog = read_table(spark, data_dir, "book_catalog")
    authors = flat_map(
        catalog, split_author_names(F.col("authors")), "author", "author_no"
    )
    return authors.select("book_id", "author_no", "author")


def book_feed_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all validation errors in the book feed."""
    return list_validation_errors(read_table(spark, data_dir, "book_feed"))


def book_ignored_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return valid feed records that differ from the version an insert-only load retains."""
    feed = read_table(spark, data_dir, "book_feed").where(IS_VALID)
    catalog = read_table(spark, data_dir, "book_catalog").drop("create_at")
    # Catalog rows have a null feed_id, which sorts first, so they take precedence over the feed.
    versions = feed.unionByName(catalog, allowMissingColumns=True)
    retained_versions = first_per_key(versions, ["book_id"], ["feed_id"]).select(
        "book_id", F.struct("feed_id", *BOOK_FIELDS).alias("kept")
    )
    compared = lookup_join(feed.distinct(), retained_versions, ["book_id"]).selectExpr(
        "feed_id",
        "book_id",
        "if(kept.feed_id IS NULL, 'catalog', 'feed') AS kept_from",
        "title IS DISTINCT FROM kept.title AS title_differs",
        "authors IS DISTINCT FROM kept.authors AS authors_differ",
        "pub_year IS DISTINCT FROM kept.pub_year AS year_differs",
    )
    return compared.where("title_differs OR authors_differ OR year_differs")
