"""Command-line interface. Each job function is a subcommand, with its parameters as options."""

import argparse
import importlib
import inspect
import json
import logging
import pkgutil
from collections.abc import Callable, Iterator, Mapping, Sequence
from datetime import timedelta
from pathlib import Path
from types import UnionType
from typing import Any, get_args

from pyspark.sql import DataFrame, SparkSession

from rillwork import jobs
from rillwork.jobs.actions import history as action_history
from rillwork.jobs.actions import keys as action_keys
from rillwork.jobs.actions import streams as action_streams
from rillwork.jobs.books import loads
from rillwork.jobs.events import funnels
from rillwork.jobs.messages import ingest, merging, parsing, rollups, rule_matches
from rillwork.jobs.payments import discounts, text_rules
from rillwork.jobs.readings import history as reading_history
from rillwork.jobs.readings import streams as reading_streams
from rillwork.jobs.signals import rule_streams, timing
from rillwork.jobs.trades import matches as trade_matches
from rillwork.jobs.trades import stored_patterns
from rillwork.jobs.trades import streams as trade_streams
from rillwork.jobs.words import streams as word_streams
from rillwork.operators.patterns import Pattern
from rillwork.operators.rules import RuleFunction
from rillwork.session import build_session
from rillwork.streaming.job import StreamJob

ENTRY_POINTS = (
    ingest.ingest_messages,
    ingest.ingest_messages_exactly_once,
    ingest.ingest_until_bad_message,
    merging.merge_partitions,
    parsing.check_messages,
    rollups.maintain_totals,
    rollups.maintain_latest,
    rollups.maintain_window_sums,
    rule_matches.match_message_rules,
    loads.load_new_books,
    loads.merge_books,
    loads.insert_books_exactly_once,
    word_streams.count_words_per_window,
    word_streams.count_words_by_wall_clock,
    word_streams.count_words_in_text_files,
    reading_streams.increment_readings,
    reading_streams.average_count_windows,
    reading_streams.save_open_windows,
    reading_streams.sum_readings,
    reading_history.split_readings,
    timing.store_signals_by_day,
    timing.sum_signal_windows,
    rule_streams.match_rules,
    rule_streams.match_rules_from_creation,
    rule_streams.match_live_rules,
    trade_matches.list_trade_matches,
    trade_matches.match_stored_trades,
    stored_patterns.match_pattern_table,
    trade_streams.match_trades,
    trade_streams.decide_trade_patterns,
    trade_streams.decide_sells,
    funnels.follow_views,
    discounts.issue_coupons,
    discounts.discount_until_below_limit,
    text_rules.flag_payments,
    text_rules.apply_payment_rules,
    text_rules.try_rule_functions,
    action_keys.profile_keys,
    action_keys.summarize_active_keys,
    action_keys.estimate_active_keys,
    action_history.apply_frequency_rules,
    action_history.apply_compound_rule,
    action_streams.alert_on_frequency,
    action_streams.alert_once_per_period,
    action_streams.alert_by_rules,
    action_streams.alert_by_compound_rule,
)


def main(argv: Sequence[str] | None = None, functions: Sequence[Callable] = ()) -> None:
    """Parse the command-line arguments and run the selected subcommand."""
    logging.basicConfig(level=logging.WARNING)
    options = vars(build_parser(functions).parse_args(argv))
    function, until, result_path = (
        options.pop(name, None) for name in ("run", "until", "result")
    )
    result = function(SparkSession.getActiveSession() or build_session(), **options)
    if isinstance(result, StreamJob):
        _run_stream(result, until)
    elif result_path:
        result.write.parquet(result_path)
    elif result is not None:
        result.show(truncate=False)


def build_parser(functions: Sequence[Callable] = ()) -> argparse.ArgumentParser:
    """Build a parser with a subcommand per function, defaulting to all entry points and queries."""
    parser = argparse.ArgumentParser(
        prog="rillwork", description="Event analytics on Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for function in functions or (*ENTRY_POINTS, *queries()):
        description = inspect.getdoc(function).replace("%", "%%")
        name = function.__name__.replace("_", "-")
        summary = description.splitlines()[0]
        subparser = subparsers.add_parser(name, help=summary, description=description)
        subparser.set_defaults(run=function)
        _add_arguments(subparser, inspect.signature(function))
    return parser


def queries() -> Iterator[Callable[[SparkSession, str], DataFrame]]:
    """Yield the public functions in the job packages whose signature is `(spark, data_dir)`."""
    for module_info in pkgutil.walk_packages(jobs.__path__, f"{jobs.__name__}."):
        module = importlib.import_module(module_info.name)
        for name, function in inspect.getmembers(module, inspect.isfunction):
            is_exported = (
                function.__module__ == module_info.name and not name.startswith("_")
            )
            if is_exported and list(inspect.signature(function).parameters) == [
                "spark",
                "data_dir",
            ]:
                yield function


def seconds(text: str) -> timedelta:
    """Parse a duration given in seconds."""
    return timedelta(seconds=float(text))


def boolean(text: str) -> bool:
    """Parse `true` or `false`, ignoring case."""
    return bool(["false", "true"].index(text.lower()))


def json_file(path: str) -> Mapping[str, Pattern]:
    """Load patterns from a JSON file that maps names to pattern specs."""
    specs = json.loads(Path(path).read_text(encoding="utf-8"))
    return {name: Pattern.from_spec(spec) for name, spec in specs.items()}


def functions_file(path: str) -> list[RuleFunction]:
    """Load rule functions from a JSON file, each with a `name`, `parameters` and `body`."""
    return [
        RuleFunction(**spec)
        for spec in json.loads(Path(path).read_text(encoding="utf-8"))
    ]


def integers(text: str) -> list[int]:
    """Parse comma-separated integers."""
    return [int(number) for number in text.split(",")]


_ARG_PARSERS: Mapping[Any, Callable[[str], Any]] = {
    str: str,
    int: int,
    bool: boolean,
    timedelta: seconds,
    Mapping[str, Pattern]: json_file,
    Sequence[RuleFunction]: functions_file,
    Sequence[int]: integers,
}


def _add_arguments(
    parser: argparse.ArgumentParser, signature: inspect.Signature
) -> None:
    for parameter in list(signature.parameters.values())[1:]:
        hint = parameter.annotation
        converter = _ARG_PARSERS[
            get_args(hint)[0] if isinstance(hint, UnionType) else hint
        ]
        has_scalar_default = isinstance(parameter.default, str | int | timedelta)
        parser.add_argument(
            "--" + parameter.name.replace("_", "-"),
            type=converter,
            metavar=converter.__name__.upper(),
            required=parameter.default is parameter.empty,
            default=argparse.SUPPRESS,
            help=f"default: {parameter.default}" if has_scalar_default else None,
        )
    if signature.return_annotation is StreamJob:
        parser.add_argument(
            "--until",
            choices=["stopped", "caught-up", "end"],
            default="stopped",
            help="keep running; stop after the present input; or also declare that input the last",
        )
    elif signature.return_annotation is DataFrame:
        parser.add_argument(
            "--result", help="write the result here as Parquet, not as a preview"
        )


def _run_stream(job: StreamJob, until: str) -> None:
    if until == "stopped":
        job.start().awaitTermination()
    elif until == "caught-up":
        job.catch_up()
    else:
        job.finish()
