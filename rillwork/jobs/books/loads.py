"""Load a book feed into a keyed table with insert-only, upsert or exactly-once semantics."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rillwork.jobs.books.validation import BOOK_FIELDS, IS_INVALID, IS_VALID
from rillwork.operators.transforms import first_per_key, last_per_key
from rillwork.plans.joins import anti_join
from rillwork.plans.scratch import materialize, create_scratch_folder
from rillwork.sinks import Target, open_store
from rillwork.sinks.store import Store, Table, Write
from rillwork.sources.streams import open_stream
from rillwork.sources.tables import SCHEMAS, Source, open_table, read_table, table_path
from rillwork.streaming.job import StreamJob
from rillwork.streaming.ordering import split_at_position
from rillwork.streaming.replay import Replay
from rillwork.streaming.state import State

CATALOG = Table("book_catalog", SCHEMAS["book_catalog"], key=["book_id"])
QUARANTINE = Table("invalid_books", SCHEMAS["book_feed"], key=["feed_id"])
INSERTED = Table("books", SCHEMAS["book_feed"], key=["book_id"])
REJECTED = Table("refused_books", SCHEMAS["book_feed"] + ", outcome string")

LOAD_RETRIES = 5


def load_new_books(
    spark: SparkSession, feed: Source, target: Target, table: str = CATALOG.name
) -> None:
    """Insert the first valid record of each new book, and quarantine invalid records.

    Existing rows are never updated, so the load is idempotent.
    """
    records = open_table(spark, feed, "book_feed")
    first = first_per_key(records.where(IS_VALID), ["book_id"], ["feed_id"])
    writes = [
        CATALOG.named(table).insert_new(_with_create_timestamp(first)),
        _quarantine(records),
    ]
    open_store(spark, target, LOAD_RETRIES).commit(writes)


def merge_books(
    spark: SparkSession, feed: Source, target: Target, table: str = CATALOG.name
) -> None:
    """Upsert each book's latest valid record into the catalog, and quarantine invalid records.

    Only new or changed rows are written, so unchanged rows keep their `create_at`.
    """
    store = open_store(spark, target, LOAD_RETRIES)
    catalog = CATALOG.named(table)
    records = open_table(spark, feed, "book_feed")
    latest = last_per_key(records.where(IS_VALID), ["book_id"], ["feed_id"])
    changes = _compare_with_catalog(latest, store.read(catalog)).where(
        "outcome <> 'unchanged'"
    )
    store.commit(
        [catalog.upsert(_with_create_timestamp(changes)), _quarantine(records)]
    )


def insert_books_exactly_once(
    spark: SparkSession,
    feed: Source,
    target: Target,
    progress: str,
    table: str = INSERTED.name,
) -> StreamJob:
    """Route each record of a feed ordered by `feed_id` to `table` or `refused_books`.

    Each batch is committed to both tables atomically, so a crash cannot lose or duplicate records.
    An out-of-order record is loaded only if neither table already contains it.
    """
    store = open_store(spark, target)
    books = INSERTED.named(table)

    def process_batch(batch: DataFrame, state: State) -> list[Write]:
        on_time, late = split_at_position(batch, state, ["feed_id"])
        records = on_time.rows
        if late is not None:
            existing = store.read(books).union(store.read(REJECTED).drop("outcome"))
            records = records.union(
                materialize(anti_join(late.distinct(), existing, ["feed_id"]))
            )
        first = first_per_key(records.where(IS_VALID), ["book_id"], ["feed_id"])
        inserted = materialize(
            anti_join(first, store.read_near(books, records), books.key)
        )
        rejected = records.dropDuplicates(["feed_id"]).join(inserted, "feed_id", "anti")
        outcome = F.expr(f"if({IS_VALID}, 'duplicate_key', 'invalid')")
        return [
            books.append(inserted),
            REJECTED.append(rejected.withColumn("outcome", outcome)),
        ]

    return StreamJob(
        open_stream(spark, feed, "book_feed"), process_batch, store, progress
    )


def book_load_keep_first(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the feed twice into a copy of the catalog, and return it with new books flagged."""
    catalog = read_table(spark, data_dir, "book_catalog")
    store = _create_catalog_store(catalog)
    for _ in range(2):
        load_new_books(spark, table_path(data_dir, "book_feed"), store)
    loaded = _compare_with_catalog(store.read(CATALOG), catalog)
    return loaded.selectExpr(
        "book_id", *BOOK_FIELDS, "outcome = 'inserted' AS inserted"
    )


def book_upsert_latest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the feed twice into a copy of the catalog, and return each book with its outcome."""
    catalog = read_table(spark, data_dir, "book_catalog")
    store = _create_catalog_store(catalog)
    for _ in range(2):
        merge_books(spark, table_path(data_dir, "book_feed"), store)
    return _compare_with_catalog(store.read(CATALOG), catalog).select(
        "book_id", *BOOK_FIELDS, "outcome"
    )


def _with_create_timestamp(books: DataFrame) -> DataFrame:
    return books.withColumn("create_at", F.localtimestamp())


def _quarantine(records: DataFrame) -> Write:
    return QUARANTINE.insert_new(records.where(IS_INVALID).distinct())


def _compare_with_catalog(books: DataFrame, catalog: DataFrame) -> DataFrame:
    """Add an `outcome` column: inserted, updated or unchanged relative to the catalog."""
    existing = catalog.select("book_id", F.struct(*BOOK_FIELDS).alias("before"))
    outcome = (
        F.when(F.col("before").isNull(), "inserted")
        .when(F.col("before").eqNullSafe(F.struct(*BOOK_FIELDS)), "unchanged")
        .otherwise("updated")
    )
    return (
        books.join(existing, "book_id", "left")
        .withColumn("outcome", outcome)
        .drop("before")
    )


def _create_catalog_store(catalog: DataFrame) -> Store:
    spark = catalog.sparkSession
    store = open_store(spark, create_scratch_folder(spark, "catalog"), LOAD_RETRIES)
    store.commit([CATALOG.append(catalog)])
    return store
