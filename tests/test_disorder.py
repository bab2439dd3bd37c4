"""Out-of-order streams lose no records, and backlogs and state stay manageable."""

import time
from datetime import timedelta
from functools import partial
from pathlib import Path

import pytest

from rillwork.jobs.actions import streams as actions
from rillwork.jobs.books import loads
from rillwork.jobs.messages import ingest, merging, rule_matches
from rillwork.jobs.messages.parsing import QUARANTINE
from rillwork.jobs.readings import streams as readings
from rillwork.sources.bounded import from_records
from rillwork.sources.streams import BATCH_BYTES_SETTING
from rillwork.sources.tables import SCHEMAS
from rillwork.streaming.offsets import SEEN_OFFSETS
from tests.support import StreamFixture, assert_rows, at, read_state


def message(partition, offset, second, payload=b"a,0"):
    return offset, partition, at(second), None, payload


def test_out_of_order_batches_load_without_data_loss(spark, tmp_path):
    records = [
        (n, book_id, "title", None, 2020)
        for n, book_id in enumerate([1, 2, None, 2, 3, 3])
    ]
    batches = records[3:], records[:4], records
    job = StreamFixture(tmp_path, "book_feed").run(
        partial(loads.insert_books_exactly_once, spark), *batches
    )
    assert_rows(job.output.read(loads.INSERTED).select("feed_id"), [(0,), (3,), (4,)])
    rejected = job.output.read(loads.REJECTED).select("feed_id", "outcome")
    assert_rows(rejected, [(1, "duplicate_key"), (2, "invalid"), (5, "duplicate_key")])


def test_out_of_order_readings_go_to_side_output(spark, tmp_path):
    batches = [(5, 1, 50)], [(2, 1, 20), (6, 1, 60)]
    job = StreamFixture(tmp_path, "keyed_readings").run(
        partial(readings.sum_readings, spark), *batches
    )
    assert_rows(job.output.read(readings.RUNNING_SUMS), [(5, 1, 1, 50), (6, 1, 2, 110)])
    assert_rows(job.output.read(job.set_aside), [(2, 1, 20)])


def test_lagging_partition_loses_no_matches_or_malformed_messages(spark, tmp_path):
    rules = from_records(spark, [(1, "a", 0, None, at(0))], SCHEMAS["pattern_rules"])
    lagging_messages = [message(1, 0, 1), message(1, 1, 2, b"bad"), message(1, 2, 8)]
    job = StreamFixture(tmp_path, "topic_messages").run(
        partial(rule_matches.match_message_rules, spark, rules=rules),
        [message(0, 0, 10)],
        [*lagging_messages, message(0, 0, 10)],
    )
    job.finish()
    assert_rows(job.output.read(rule_matches.MATCHES), [(1, 1, 2, at(10), 0)])
    assert_rows(job.output.read(QUARANTINE), [(1, 1, b"bad", "missing_value")])
    assert_rows(job.output.read(job.set_aside), [(at(1), 1, 0, b"a,0")])


def test_merge_waits_for_slowest_partition(spark, tmp_path):
    stream = StreamFixture(tmp_path, "topic_messages")
    build_job = partial(merging.merge_partitions, spark, partitions=[0, 1])
    leading_messages = [message(0, 0, 10), message(0, 1, 500), message(0, 2, 494)]
    job = stream.run(
        build_job,
        leading_messages,
        [message(1, 7, 3), message(1, 8, 16), message(2, 0, 0)],
    )

    def read_ordered():
        return job.output.read(merging.ORDERED).select(
            "partition_no", "msg_offset", "seq_no"
        )

    assert_rows(read_ordered(), [(1, 7, 1), (0, 0, 2)])
    job.finish()
    assert_rows(read_ordered(), [(1, 7, 1), (0, 0, 2), (1, 8, 3), (0, 1, 4)])
    assert_rows(job.output.read(merging.LATE), [(0, 2, at(494), "a", 0)])
    assert_rows(job.output.read(job.set_aside), [(at(0), 2, 0, b"a,0")])


def test_backlog_uses_multiple_batches_and_one_bitmask_per_64_offsets(spark, tmp_path):
    session = spark.newSession()
    stream = StreamFixture(tmp_path, "topic_messages")
    session.conf.set(BATCH_BYTES_SETTING, "1")
    for start_offset in 64, 0, 32:
        stream.add(
            *(
                message(0, offset, 0)
                for offset in range(start_offset, start_offset + 64)
            )
        )
    job = ingest.ingest_messages_exactly_once(session, *stream.locations)
    job.catch_up()
    assert len(list(Path(stream.output).glob("commit-*"))) == 3
    assert_rows(
        job.output.read(ingest.MESSAGES), [(0, offset, "a", 0) for offset in range(128)]
    )
    assert_rows(read_state(spark, stream, SEEN_OFFSETS), [(0, 0, -1), (0, 64, -1)])


def test_running_ingest_checkpoints_every_five_seconds(spark, tmp_path):
    stream = StreamFixture(tmp_path, "topic_messages")
    query = ingest.ingest_messages(spark, *stream.locations).start()
    try:
        for batch_id in range(2):
            stream.add(message(0, batch_id, 0))
            deadline = time.monotonic() + 120
            while not Path(
                stream.progress, "stream", "commits", str(batch_id)
            ).exists():
                assert time.monotonic() < deadline
                time.sleep(0.1)
        assert query._jsq.streamingQuery().trigger().intervalMs() == 5000
    finally:
        query.stop()


@pytest.mark.parametrize(
    "build_job, table",
    [
        (actions.alert_once_per_period, "periods"),
        (
            partial(actions.alert_on_frequency, granularity=timedelta(minutes=1)),
            "expiries",
        ),
    ],
)
def test_single_key_batch_writes_state_only_for_that_key(
    spark, tmp_path, build_job, table
):
    taps = [(n, at(n), None, f"user{n % 20}", "ip", None, "tap") for n in range(21)]
    stream = StreamFixture(tmp_path, "user_actions")
    stream.run(partial(build_job, spark), taps[:20], taps[20:])
    latest_state_path = max(Path(stream.progress, "state").glob(f"commit-*/{table}"))
    assert_rows(
        spark.read.parquet(str(latest_state_path)).select("counter_key"),
        [("user0:ip:tap:",)],
    )
