"""Tests for batch job side outputs: quarantined rows, resume offsets, partitions and summaries."""

from rillwork.jobs.actions.keys import estimate_active_keys, summarize_active_keys
from rillwork.jobs.messages import ingest
from rillwork.jobs.messages.parsing import check_messages
from rillwork.jobs.readings.history import split_readings
from rillwork.jobs.signals.timing import store_signals_by_day
from rillwork.jobs.trades.matches import list_trade_matches
from rillwork.sinks import open_store
from rillwork.sources.bounded import from_records
from rillwork.sources.tables import SCHEMAS
from tests.support import assert_rows, at

# The corrupt payload is synthetic and is delivered twice.
DELIVERIES = [
    (4, 0, b"a,1"),
    (5, 0, b"\xff,2"),
    (5, 0, b"\xff,2"),
    (6, 0, b"a,3"),
    (9, 1, b"b,4"),
]


def messages(spark):
    rows = [
        (offset, partition, at(0), None, payload)
        for offset, partition, payload in DELIVERIES
    ]
    return from_records(spark, rows, SCHEMAS["topic_messages"])


def list_subfolders(directory):
    return {path.name for path in directory.iterdir() if path.is_dir()}


def test_rejected_message_is_quarantined_once_with_raw_payload(spark, tmp_path):
    quarantine_dir = str(tmp_path / "bad")
    check_messages(spark, messages(spark), quarantine_dir)
    assert_rows(spark.read.parquet(quarantine_dir), [(0, 5, b"\xff,2", "bad_encoding")])


def test_fail_fast_ingest_records_resume_offsets(spark, tmp_path):
    store = open_store(spark, str(tmp_path))
    ingest.ingest_until_bad_message(spark, messages(spark), store)
    assert_rows(store.read(ingest.MESSAGES), [(0, 4, "a", 1), (1, 9, "b", 4)])
    assert_rows(store.read(ingest.RESUME_POSITIONS), [(0, 5, 5, 3), (1, None, 10, 1)])


def test_signals_are_partitioned_by_date_or_quarantined(wary_spark, tmp_path):
    rows = [
        (n, 1, "a", 0, time_ms)
        for n, time_ms in enumerate([86_399_999, 86_400_000, -1, None])
    ]
    signals_df = from_records(wary_spark, rows, SCHEMAS["signal_events"])
    store_signals_by_day(
        wary_spark, signals_df, str(tmp_path / "days"), str(tmp_path / "untimed")
    )
    assert list_subfolders(tmp_path / "days") == {
        "event_date=1970-01-01",
        "event_date=1970-01-02",
    }
    assert_rows(wary_spark.read.parquet(str(tmp_path / "untimed")), rows[2:])


def test_readings_are_partitioned_by_branch(spark, tmp_path):
    df = from_records(
        spark, [(1, 1, 5), (2, 1, 0), (3, 1, None)], SCHEMAS["keyed_readings"]
    )
    split_readings(spark, df, str(tmp_path / "out"))
    expected_partitions = {
        "branch=above_zero",
        "branch=zero_or_below",
        "branch=unknown",
    }
    assert list_subfolders(tmp_path / "out") == expected_partitions


def test_matched_events_are_written_as_text_partitioned_by_pattern(spark, tmp_path):
    rows = [(17, 1, "sell", None, None), (18, 1, "buy", None, None)]
    trades_df = from_records(spark, rows, SCHEMAS["trade_events"])
    list_trade_matches(spark, trades_df, str(tmp_path / "out"), key="account_id")
    assert list_subfolders(tmp_path / "out") == {
        "pattern=single",
        "pattern=strict",
        "pattern=followed",
    }
    lines_df = spark.read.text(str(tmp_path / "out" / "pattern=strict"))
    assert_rows(
        lines_df, [("Event{type='sell', id=17}",), ("Event{type='buy', id=18}",)]
    )


def test_merges_summaries_across_runs(spark, tmp_path):
    output_dir = str(tmp_path / "summaries")
    for users in ("uv", "vw"):
        rows = [
            (n, at(0), None, user, None, None, None) for n, user in enumerate(users)
        ]
        summarize_active_keys(
            spark, from_records(spark, rows, SCHEMAS["user_actions"]), output_dir
        )
    estimates_df = estimate_active_keys(spark, output_dir).drop("period_start")
    assert_rows(estimates_df, [("hour", 4, 3), ("day", 4, 3)])
