"""Tests for column expressions, in-memory sources and record-level transforms."""

from datetime import UTC, date, datetime

import pandas as pd
import pytest
from pyspark.sql import functions as F

from rillwork.functions.numbers import MAX_LONG, exact_add, floor_to, truncating_divide
from rillwork.functions.text import (
    composite_key,
    split_fields,
    parse_strict_int,
    format_tuple,
)
from rillwork.functions.times import (
    HOUR,
    MAX_EPOCH_MS,
    Clock,
    from_epoch_ms,
    period_start,
    utc_date,
)
from rillwork.jobs.messages.parsing import parse_messages
from rillwork.operators.transforms import flat_map, map_records, route
from rillwork.session import using_settings
from rillwork.sources.bounded import (
    register_temp_view,
    from_records,
    empty_dataframe,
    sequence,
)
from rillwork.sources.streams import from_kafka_records, kafka_options
from rillwork.sources.tables import SCHEMAS
from tests.support import assert_rows, at, collect_tuples


def evaluate(spark, column_type, values, expression):
    """Evaluate `expression` with `values` as column `x` and return an input-to-result dict."""
    return dict(
        collect_tuples(
            from_records(spark, values, f"x {column_type}").select("x", expression)
        )
    )


@pytest.mark.parametrize("delimiter", [" ", ",", "|"])
def test_split_fields_drops_only_trailing_empty_fields(spark, delimiter):
    cases = {
        "a b": ["a", "b"],
        "a  b": ["a", "", "b"],
        " a": ["", "a"],
        "a  ": ["a"],
        "": [""],
        " ": [],
        "a\tb": ["a\tb"],
        "a \n": ["a", "\n"],
    }
    cases = {text.replace(" ", delimiter): fields for text, fields in cases.items()} | {
        None: None
    }
    assert evaluate(spark, "string", cases, split_fields("x", delimiter)) == cases


def test_parse_strict_int(spark):
    cases = {"7": 7, "+7": 7, "-007": -7, "0" * 40 + "1": 1, "-2147483648": -(2**31)}
    cases |= dict.fromkeys([" 7", "7\n", "7.0", "７", "", "+", "2147483648", None])
    assert evaluate(spark, "string", cases, parse_strict_int("x")) == cases


def test_rejected_messages_report_first_validation_failure(spark):
    # The corrupted payloads are synthetic test data.
    cases = {
        b"a,7,extra": ("ok", "a", 7),
        b",-7": ("ok", "", -7),
        None: ("null_payload", None, None),
        b"a,7,\xff": ("bad_encoding", None, None),
        b"a,,": ("missing_value", None, None),
        b"a,,5": ("not_integer", None, None),
        b"a,2147483648": ("out_of_range", None, None),
    }
    parsed = parse_messages(from_records(spark, cases, "payload binary"))
    expected = [(payload, *result) for payload, result in cases.items()]
    assert_rows(parsed.select("payload", "verdict", "name", "value"), expected)


def test_composite_key_uses_empty_segments_for_null_and_unknown_fields(spark):
    df = from_records(
        spark, [(41, None, "tap")], "userid int, ip string, action string"
    )
    assert_rows(
        df.select(composite_key("userid,ip,action,x`y", df.columns)), [("41::tap::",)]
    )


def test_tuples_are_formatted_without_escaping(spark):
    df = from_records(spark, [("a,b", 4), ("", None)], "word string, n int")
    assert_rows(df.select(format_tuple("word", "n")), [("(a,b,4)",), ("(,null)",)])


def test_division_truncates_toward_zero_and_floor_rounds_down(spark):
    assert evaluate(spark, "long", [11, -11], truncating_divide("x", "2")) == {
        11: 5,
        -11: -5,
    }
    assert evaluate(spark, "long", [4999, -1], floor_to("x", 5000)) == {
        4999: 0,
        -1: -5000,
    }


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_addition_is_exact_or_raises_on_overflow(spark, ansi):
    with using_settings(spark, {"spark.sql.ansi.enabled": ansi}):
        cases = {1: 2, 21: 22, 22: 23, MAX_LONG - 1: MAX_LONG, None: None}
        assert evaluate(spark, "long", cases, exact_add("x", "1")) == cases
        with pytest.raises(Exception, match="overflow"):
            evaluate(spark, "long", [MAX_LONG], exact_add("x", "1"))


def test_calendar_periods_ignore_session_time_zone(wary_spark):
    before_epoch = datetime(1969, 12, 31, 23, 59, 59, 999999, UTC)
    dates = {
        at(7199): date(2024, 2, 28),
        at(7200): date(2024, 2, 29),
        before_epoch: date(1969, 12, 31),
    }
    assert evaluate(wary_spark, "timestamp", dates, utc_date("x")) == dates
    hours = {at(3599.999): at(0), at(3600): at(3600)}
    assert evaluate(wary_spark, "timestamp", hours, period_start("x", HOUR)) == hours


def test_from_epoch_ms_returns_null_before_epoch_or_after_year_9999(spark):
    cases = {
        -1: None,
        0: 0,
        MAX_EPOCH_MS: MAX_EPOCH_MS,
        MAX_EPOCH_MS + 1: None,
        MAX_LONG: None,
    }
    assert evaluate(spark, "long", cases, F.unix_millis(from_epoch_ms("x"))) == cases


def test_clock_rejects_string_column(spark):
    with pytest.raises(TypeError, match="timestamp or an integer"):
        Clock.of(empty_dataframe(spark, "time string"), "time")


def test_bounded_sources(spark):
    assert_rows(sequence(spark, -1, 1), [(-1,), (0,), (1,)])
    assert_rows(
        from_records(spark, "ba", "letter string", position="n"), [(1, "b"), (2, "a")]
    )


def test_temp_views_support_sql_filter_and_union(spark):
    pairs = from_records(
        spark, [(1, "hello"), (2, "Foo"), (3, "foo")], "a int, b string"
    )
    register_temp_view(pairs, "feed", ["count", "word"])
    result = spark.sql(
        "SELECT word FROM feed WHERE word LIKE 'F%' UNION ALL SELECT word FROM feed"
    )
    assert_rows(result, [("Foo",), ("Foo",), ("foo",), ("hello",)])


def test_kafka_topic_is_read_from_earliest_offset():
    assert kafka_options(
        "kafka://one.invalid:9092,two.invalid:9092/input?kafka.group.id=g"
    ) == {
        "kafka.bootstrap.servers": "one.invalid:9092,two.invalid:9092",
        "subscribe": "input",
        "startingOffsets": "earliest",
        "kafka.group.id": "g",
    }
    with pytest.raises(ValueError, match="kafka://servers/topic"):
        kafka_options("kafka://one.invalid")


def test_kafka_records_are_converted_to_message_schema(spark):
    schema = "key binary, value binary, topic string, partition int, offset long, timestamp timestamp"
    messages = from_kafka_records(
        from_records(spark, [(None, b"a,1", "t", 2, 9, at(0))], schema)
    )
    assert messages.dtypes == empty_dataframe(spark, SCHEMAS["topic_messages"]).dtypes
    assert_rows(messages, [(9, 2, at(0), None, b"a,1")])


def test_routing_preserves_all_rows(spark):
    df = from_records(spark, [5, 0, None], "x int")
    routed = route(df, {"up": "x > 0", "flat": "x >= 0"}, otherwise="unknown")
    assert_rows(routed, [(5, "up"), (0, "flat"), (None, "unknown")])


def test_pandas_udfs_work_in_filter_map_and_flat_map(spark):
    def reverse(texts: pd.Series) -> pd.Series:
        return texts.str[::-1]

    def split_letters(texts: pd.Series) -> pd.Series:
        return texts.map(list)

    reversed_word = F.pandas_udf(reverse, "string")("word")
    df = from_records(spark, ["ab", "aa"], "word string")
    mapped = map_records(
        df,
        reversed_word != F.col("word"),
        {"size": "length(word)"},
        {"m": reversed_word},
    )
    exploded = flat_map(
        mapped, F.pandas_udf(split_letters, "array<string>")("m"), "letter", "n"
    )
    assert_rows(exploded, [("ab", 2, "ba", 1, "b"), ("ab", 2, "ba", 2, "a")])
