"""Report tests using small synthetic datasets and hand-computed expected results."""

from datetime import datetime

import pytest

from rillwork.jobs.actions.thresholds import learned_alert_thresholds
from rillwork.jobs.books.reports import book_ignored_changes
from rillwork.jobs.events.funnels import follow_views
from rillwork.jobs.messages.audits import (
    message_delivery_reconciliation,
    message_offset_gaps,
)
from rillwork.sources.bounded import from_records
from tests.awkward_tables import write_tables
from tests.support import assert_rows, at


def test_reconciles_deliveries_and_detects_offset_gaps(spark, tmp_path):
    valid = (0, 1, at(0), None, b"a,5")
    malformed = (1, 1, at(1), None, b"a")
    later_metadata = (70, 1, at(3600))
    messages = [
        valid,
        valid,
        valid,
        malformed,
        malformed,
        (*later_metadata, None, b"b,-2"),
    ]
    data_dir = write_tables(tmp_path, {"topic_messages": messages})
    expected_hourly = [(1, at(0), 5, 1, 1, 2, 5), (1, at(3600), 1, 1, 0, 0, -2)]
    assert_rows(message_delivery_reconciliation(spark, data_dir), expected_hourly)
    assert_rows(message_offset_gaps(spark, data_dir), [(1, 2, 69, 68)])


def test_reports_changes_ignored_by_insert_only_load(spark, tmp_path):
    catalog = [(1, "Stored", None, 2000, datetime(2020, 1, 1))]
    books = [(1, "Stored"), (1, "Revised"), (2, "First"), (2, "First"), (2, "Second")]
    feed = [(feed_id, *book, None, 2000) for feed_id, book in enumerate(books)]
    data_dir = write_tables(tmp_path, {"book_catalog": catalog, "book_feed": feed})
    assert_rows(
        book_ignored_changes(spark, data_dir).select("feed_id", "book_id"),
        [(1, 1), (4, 2)],
    )


def test_learned_threshold_is_just_above_historical_hourly_peak(spark, tmp_path):
    seconds = [0, 1, 2, 3600, *range(86_400, 86_404), 90_000]
    tap_actions = [
        (n, at(second), None, "u", "ip", None, "tap")
        for n, second in enumerate(seconds)
    ]
    data_dir = write_tables(tmp_path, {"user_actions": tap_actions})
    assert_rows(learned_alert_thresholds(spark, data_dir), [("tap", 4, 2, 2, 1)])


@pytest.mark.parametrize(
    "ts",
    [
        "1710000000000 + hours * 3600000",
        "timestamp_seconds(1710000000 + hours * 3600)",
        "TIMESTAMP_NTZ '2024-03-09 16:00:00' + make_dt_interval(0, hours)",
    ],
)
def test_funnel_handles_each_timestamp_type_across_dst_transition(spark, ts):
    session = spark.newSession()
    session.conf.set("spark.sql.session.timeZone", "America/New_York")
    steps = [(0, "view"), (1, "view"), (23, "click"), (24, "purchase"), (24, "view")]
    events_df = from_records(session, steps, "hours int, event_type string", "event_id")
    views_df = follow_views(
        session, events_df.selectExpr("*", "1 AS user_id", f"{ts} AS ts")
    )
    conversion_exprs = ["clicked_at IS NOT NULL", "purchased_at IS NOT NULL"]
    expected = [(1, True, False, 1), (2, True, True, 2), (5, False, False, 2)]
    assert_rows(
        views_df.selectExpr("view_id", *conversion_exprs, "recent_views"), expected
    )
