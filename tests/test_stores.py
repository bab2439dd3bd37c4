"""Test that folder and JDBC stores give the same guarantees. JDBC tests use embedded Derby."""

import contextlib
import uuid
from datetime import datetime
from functools import partial

import pytest
from pyspark.sql import functions as F

from rillwork.jobs.books import loads
from rillwork.jobs.messages import ingest
from rillwork.jobs.messages.parsing import QUARANTINE
from rillwork.jobs.signals.rules import RULES, load_rules
from rillwork.sinks import open_store
from rillwork.sinks.folder import FolderStore
from rillwork.sinks.store import BatchId, Table
from rillwork.sources.bounded import from_records
from rillwork.sources.tables import SCHEMAS
from rillwork.streaming.job import StreamJob
from tests.support import StreamFixture, assert_rows, at, crash, collect_tuples

PAIRS_TABLE = Table("pairs", "id bigint, label string", key=["id"])
BY_LABEL_TABLE = Table("by_label", "id bigint, label string", key=["label"])
LOG_TABLE = Table("entries", "id bigint, label string")


@pytest.fixture
def database_url():
    return f"jdbc:derby:memory:{uuid.uuid4().hex};create=true"


@pytest.fixture(params=["folder", "database"])
def store(request, spark, tmp_path, database_url):
    return open_store(
        spark, str(tmp_path / "store") if request.param == "folder" else database_url
    )


@pytest.fixture
def pairs(spark):
    return lambda *rows: from_records(spark, rows, "id int, label string").coalesce(2)


def test_write_modes(store, pairs):
    assert_rows(store.read(PAIRS_TABLE), [])
    df = pairs((1, "a"), (2, "b"))
    store.commit(
        [
            PAIRS_TABLE.insert_new(pairs((1, None))),
            BY_LABEL_TABLE.upsert(df),
            LOG_TABLE.append(df),
        ]
    )
    store.commit(
        [
            PAIRS_TABLE.insert_new(df),
            BY_LABEL_TABLE.upsert(pairs((3, "a"))),
            LOG_TABLE.append(df),
        ]
    )
    assert_rows(store.read(PAIRS_TABLE), [(1, None), (2, "b")])
    assert_rows(store.read(BY_LABEL_TABLE), [(3, "a"), (2, "b")])
    assert_rows(store.read(LOG_TABLE), [(1, "a"), (2, "b")] * 2)
    store.commit([LOG_TABLE.replace(pairs((9, "z")))])
    assert_rows(store.read(LOG_TABLE), [(9, "z")])


def test_long_strings_are_stored_and_compared_without_truncation(store, pairs):
    first = (1, "x" * 39_999 + "a")
    second = (2, "x" * 39_999 + "b")
    store.commit(
        [
            BY_LABEL_TABLE.insert_new(pairs(first, (3, "x"))),
            PAIRS_TABLE.upsert(pairs(first)),
        ]
    )
    store.commit([BY_LABEL_TABLE.insert_new(pairs((9, first[1]), second, (4, "x ")))])
    assert_rows(store.read(BY_LABEL_TABLE), [first, second, (3, "x"), (4, "x ")])
    assert_rows(store.read(PAIRS_TABLE), [first])


def test_keyed_table_compacts_parts_and_prunes_reads_by_key(spark, tmp_path, pairs):
    for key in range(6):
        store = FolderStore(spark, str(tmp_path), min_parts=2, min_seek_bytes=0)
        store.commit([PAIRS_TABLE.insert_new(pairs((key, "new"), (key - 1, "again")))])
    assert_rows(
        store.read(PAIRS_TABLE), [(-1, "again"), *((key, "new") for key in range(6))]
    )
    assert (
        len({file.split("/")[-3] for file in store.read(PAIRS_TABLE).inputFiles()}) <= 2
    )
    assert_rows(
        store.read_near(PAIRS_TABLE, pairs((3, None), (None, None))), [(3, "new")]
    )


def test_batch_commits_are_idempotent_per_writer(store, pairs):
    for batch in [("one", 0), ("one", 0), ("one", 1), ("one", 0), ("other", 0)]:
        store.commit([LOG_TABLE.append(pairs(batch[::-1]))], BatchId(*batch))
    assert_rows(store.read(LOG_TABLE), [(0, "one"), (1, "one"), (0, "other")])


def test_commit_is_atomic_when_one_write_fails(store, spark, pairs):
    store.retries = 0
    bad_df = spark.range(1).select(
        "id", F.raise_error("unwritable").cast("string").alias("label")
    )
    with pytest.raises(Exception, match="unwritable"):
        store.commit(
            [LOG_TABLE.append(pairs((1, "a"))), PAIRS_TABLE.upsert(bad_df)],
            BatchId("one", 0),
        )
    assert_rows(store.read(LOG_TABLE), [])
    assert not store.holds(BatchId("one", 0))


@pytest.mark.parametrize("failures, stored", [(2, [(1, "a")]), (3, [])])
def test_retries_are_limited(spark, tmp_path, pairs, monkeypatch, failures, stored):
    store = FolderStore(spark, str(tmp_path), retries=2)
    original_publish = store.publish
    errors = [OSError("outage")] * failures

    def flaky_publish(*args):
        if errors:
            raise errors.pop()
        original_publish(*args)

    monkeypatch.setattr(store, "publish", flaky_publish)
    with contextlib.nullcontext() if stored else pytest.raises(OSError, match="outage"):
        store.commit([LOG_TABLE.append(pairs((1, "a")))])
    assert_rows(store.read(LOG_TABLE), stored)
    assert not list(tmp_path.glob("_staging*"))


def test_compaction_preserves_data_and_deletes_only_own_commits(spark, tmp_path, pairs):
    FolderStore(spark, str(tmp_path)).commit(
        [PAIRS_TABLE.upsert(pairs((1, "kept"), (2, "gone")))]
    )
    store = FolderStore(spark, str(tmp_path), min_parts=2)
    for change in [(2, None), (3, "old"), (3, "new")]:
        store.commit(
            [PAIRS_TABLE.upsert(pairs(change), retain=F.col("label").isNotNull())]
        )
        store.drop_superseded()
    assert_rows(
        FolderStore(spark, str(tmp_path)).read(PAIRS_TABLE), [(1, "kept"), (3, "new")]
    )
    assert [int(path.name[-1]) for path in sorted(tmp_path.glob("commit-*"))] == [
        0,
        2,
        3,
    ]


def test_database_applies_defaults_and_enforces_column_lengths(
    spark, database_url, pairs
):
    store = open_store(spark, database_url, retries=0)
    store.execute(
        'CREATE TABLE pairs ("id" BIGINT PRIMARY KEY, "label" VARCHAR(3), "n" INT DEFAULT 7)'
    )
    table = Table("pairs", "id bigint, label string, n int", key=["id"])
    store.commit([table.insert_new(pairs((1, "abc"), (2, None)))])
    with pytest.raises(Exception, match="truncation"):
        store.commit(
            [LOG_TABLE.append(pairs((3, "c"))), table.upsert(pairs((1, "long")))],
            BatchId("w", 0),
        )
    assert_rows(store.read(table), [(1, "abc", 7), (2, None, 7)])
    assert_rows(store.read(LOG_TABLE), [])
    assert not store.holds(BatchId("w", 0))


def test_duplicates_staged_by_task_retry_are_not_published(
    spark, database_url, pairs, monkeypatch
):
    store = open_store(spark, database_url)
    original_save, repeat_counts = store._save, [2]

    def duplicate_first_append(df, name, mode, **options):
        for _ in range(
            repeat_counts.pop() if mode == "append" and repeat_counts else 1
        ):
            original_save(df, name, mode, **options)

    monkeypatch.setattr(store, "_save", duplicate_first_append)
    store.commit([LOG_TABLE.append(pairs((1, "a")))], BatchId("one", 0))
    assert not repeat_counts
    assert_rows(store.read(LOG_TABLE), [(1, "a")])


def test_inserts_books_into_existing_table_with_custom_name_and_key(
    spark, database_url, tmp_path
):
    store = open_store(spark, database_url)
    store.execute("""CREATE TABLE shelf ("feed_id" BIGINT, "book_id" BIGINT PRIMARY KEY,
            "title" VARCHAR(100), "authors" VARCHAR(100), "pub_year" INT)""")
    first = (1, 7, "a", None, 2019)
    revised = (2, 7, "b", None, 2020)
    null_id = (3, None, "", "", 0)
    build_job = partial(loads.insert_books_exactly_once, spark, table="shelf")
    StreamFixture(tmp_path, "book_feed").run(
        lambda source, _, checkpoint_dir: build_job(
            source, database_url, checkpoint_dir
        ),
        [first],
        [first, revised, null_id],
    )
    assert_rows(store.read(loads.INSERTED.named("shelf")), [first])
    assert_rows(
        store.read(loads.REJECTED), [(*revised, "duplicate_key"), (*null_id, "invalid")]
    )


def test_loads_rules_from_database(spark, database_url):
    rule = (1, "a", 2, None, at(0))
    rules_df = from_records(spark, [rule], RULES.columns)
    open_store(spark, database_url).commit([RULES.append(rules_df)])
    assert_rows(load_rules(spark, database_url), [rule])


@pytest.mark.parametrize(
    "build_job, table, copies",
    [
        (ingest.ingest_messages, ingest.VALUES, 2),
        (ingest.ingest_messages_exactly_once, ingest.MESSAGES, 1),
    ],
    ids=["at least once", "exactly once"],
)
def test_delivery_guarantees_across_crashes(
    spark, store, tmp_path, build_job, table, copies
):
    stream = StreamFixture(tmp_path, "topic_messages")
    stream.add((0, 0, at(0), None, b"a,1"), (1, 0, at(0), None, b"a, 2"))
    fail_before = partial(crash, after_commit=False)
    fail_after = partial(crash, after_commit=True)

    for run, expected_count in [
        (fail_before, 0),
        (fail_after, 1),
        (StreamJob.catch_up, copies),
    ]:
        run(build_job(spark, str(stream.inbox), store, stream.progress))
        assert_rows(
            store.read(table).select("name", "value"), [("a", 1)] * expected_count
        )
        assert_rows(
            store.read(QUARANTINE), [(0, 1, b"a, 2", "not_integer")] * expected_count
        )


@pytest.mark.parametrize(
    "load, titles, rewritten",
    [
        (loads.load_new_books, ["same", "stored", "first"], [3]),
        (loads.merge_books, ["same", None, "second"], [2, 3]),
    ],
)
def test_book_loads_update_timestamps_only_for_written_rows(
    spark, store, load, titles, rewritten
):
    initial_ts = datetime(2020, 1, 1)
    catalog = [
        (1, "same", None, None, initial_ts),
        (2, "stored", None, None, initial_ts),
    ]
    store.commit(
        [loads.CATALOG.append(from_records(spark, catalog, SCHEMAS["book_catalog"]))]
    )
    books = [
        (1, "same"),
        (2, None),
        (3, "x" * 101),
        (3, "first"),
        (3, "second"),
        (None, "no key"),
    ]
    records = [(feed_id, *book, None, None) for feed_id, book in enumerate(books)]
    feed_df = from_records(spark, records, SCHEMAS["book_feed"])

    load(spark, feed_df, store)
    loaded_rows = sorted(collect_tuples(store.read(loads.CATALOG)))
    assert [row[1] for row in loaded_rows] == titles
    assert [row[0] for row in loaded_rows if row[-1] != initial_ts] == rewritten
    load(spark, feed_df, store)
    assert_rows(store.read(loads.CATALOG), loaded_rows)
    assert_rows(store.read(loads.QUARANTINE).select("feed_id"), [(2,), (5,)])
