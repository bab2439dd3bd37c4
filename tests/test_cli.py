"""Tests for running jobs from the command line."""

import json

import pytest

from rillwork.cli import build_parser, main
from rillwork.jobs.trades.sql import SELL_THEN_CHEAPER_BUY
from rillwork.jobs.words.streams import WINDOW_COUNTS
from rillwork.sinks import open_store
from rillwork.sources.tables import table_path
from tests.support import StreamFixture, assert_rows, at, run_sql, collect_tuples


def test_help_lists_entry_points_and_queries():
    help_text = build_parser().format_help()
    assert "ingest-messages" in help_text and "sell-timeouts" in help_text


def test_stream_requires_progress_location(capsys):
    with pytest.raises(SystemExit):
        main(["ingest-messages", "--source", "in", "--output", "out"])
    assert "--progress" in capsys.readouterr().err


def test_stream_runs_until_end_of_input(spark, tmp_path):
    stream = StreamFixture(tmp_path, "text_lines")
    stream.add((1, at(0), "a"), (2, at(59), "a"))
    locations = [
        f"--source={stream.inbox}",
        f"--output={stream.output}",
        f"--progress={stream.progress}",
    ]
    main(["count-words-per-window", *locations, "--window=60", "--until=end"])
    counts = open_store(spark, stream.output).read(WINDOW_COUNTS)
    assert_rows(counts, [(at(0), at(60), "a", 2, "(a,2)")])


def test_loads_patterns_from_file(spark, tmp_path, awkward_dir):
    stages = [
        {"name": "sell", "where": "trade_type = 'sell'"},
        {
            "name": "buy",
            "where": "trade_type = 'buy'",
            "given": ["price", "<", "sell.price"],
        },
    ]
    patterns_path = tmp_path / "patterns.json"
    result_path = tmp_path / "result"
    patterns_path.write_text(
        json.dumps({"cheaper": {"stages": stages, "within_ms": 5000}})
    )
    source_path = table_path(awkward_dir, "trade_events")
    options = [
        f"--source={source_path}",
        f"--patterns={patterns_path}",
        f"--result={result_path}",
    ]
    main(["match-stored-trades", *options])
    expected = run_sql(awkward_dir, SELL_THEN_CHEAPER_BUY)
    assert_rows(
        spark.read.parquet(str(result_path)).select(*expected.column_names),
        collect_tuples(expected),
    )
