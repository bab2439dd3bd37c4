"""Chains of matches, in which the end of one match is the start of the next."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rillwork.jobs.signals.rules import DEFAULT_BOUND_MS, TIME_ORDER, TOLERANCE
from rillwork.operators.chains import resolve_chains
from rillwork.operators.patterns import Compare, Matcher, Pattern
from rillwork.sources.tables import read_table

NO_SHARP_RISE = (
    Pattern.begin("start")
    .followed_by(
        "end", given=Compare("signal_value", "<=", f"start.signal_value + {TOLERANCE}L")
    )
    .within(timedelta(milliseconds=DEFAULT_BOUND_MS))
)


def signal_match_chains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the last signal, hop count and change in value of each signal's chain.

    A signal links to the first later signal with the same source and name whose value is at most
    2 higher, provided it occurs within 5 seconds.
    """
    signals = read_table(spark, data_dir, "signal_events").dropna()
    attempts = Matcher(
        NO_SHARP_RISE, ["source_id", "signal_name"], TIME_ORDER
    ).attempts(signals)
    links = attempts.selectExpr(
        "start.signal_id", "start.signal_value", "end.signal_id AS next_id"
    )
    chains = resolve_chains(
        links, "signal_id", "next_id", F.struct("signal_id", "signal_value")
    )
    return chains.selectExpr(
        "signal_id",
        "next_id",
        "last.signal_id AS last_id",
        "hops",
        "bigint(last.signal_value) - signal_value AS difference",
    )
