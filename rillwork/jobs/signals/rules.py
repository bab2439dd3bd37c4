"""Load stored signal rules and build the pattern they define.

A rule applies to one signal name. Every event with that name starts a match attempt, which ends
at the first later such event whose value is at most 2 above the rule's expected value.
"""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rillwork.functions.times import Duration
from rillwork.operators.patterns import Pattern
from rillwork.plans.joins import lookup_join
from rillwork.plans.scratch import materialize_as_table
from rillwork.sinks import open_store
from rillwork.sinks.store import Table
from rillwork.sources.tables import SCHEMAS, Source, open_table

TOLERANCE = 2
DEFAULT_BOUND_MS = 5000
TIME_ORDER = ["epoch_ms", "signal_id"]

RULES = Table("pattern_rules", SCHEMAS["pattern_rules"], key=["rule_id"])

# Per-rule time bound. Requires the events to have their rule's `within_ms` column.
RULE_BOUND_SQL = f"coalesce(start.within_ms, {DEFAULT_BOUND_MS})"


def build_rule_pattern(
    bound: Duration = timedelta(milliseconds=DEFAULT_BOUND_MS),
    starts_if: str | None = None,
) -> Pattern:
    """Return the pattern to match, per `rule_id`, on the output of `join_signals_to_rules`."""
    return (
        Pattern.begin("start", starts_if)
        .followed_by("end", "is_expected")
        .within(bound)
    )


def join_signals_to_rules(signals: DataFrame, rules: DataFrame) -> DataFrame:
    """Join signals to rules on `signal_name` and add an `is_expected` flag.

    With one row per (signal, rule) pair, any number of rules can run as one pattern keyed by rule.
    """
    is_expected = F.expr(f"bigint(signal_value) - expected_value <= {TOLERANCE}")
    joined = lookup_join(signals, rules, ["signal_name"])
    return joined.withColumn("is_expected", is_expected).drop("expected_value")


def ceil_epoch_ms_sql(timestamp_col: str) -> str:
    """Return SQL that converts a timestamp to epoch milliseconds, rounding up."""
    return f"bigint(ceil(unix_micros({timestamp_col}) / 1000.0))"


def build_rule_versions(rules: DataFrame, changes: DataFrame) -> DataFrame:
    """Return each rule version with its validity interval [`from_ms`, `until_ms`).

    A null `until_ms` is open-ended. Creations and changes apply in timestamp order, with ties
    broken by changelog order. No-op changes do not create a new version.
    """
    definition = "struct(signal_name, expected_value, within_ms)"
    created = rules.selectExpr("rule_id", "created_at", "NULL", definition)
    changed = changes.selectExpr(
        "rule_id", "changed_at", "change_id", f"if(deleted, NULL, {definition})"
    )
    changelog = created.union(changed).toDF("rule_id", "at", "change_id", "rule")
    rule_window = Window.partitionBy("rule_id").orderBy("at", "change_id")
    return (
        changelog.withColumn("before", F.lag("rule").over(rule_window))
        .where("NOT rule <=> before")
        .withColumn("from_ms", F.expr(ceil_epoch_ms_sql("at")))
        .withColumn("until_ms", F.lead("from_ms").over(rule_window))
        .where("rule IS NOT NULL AND NOT from_ms <=> until_ms")
        .select("rule_id", "from_ms", "until_ms", "rule.*")
    )


def load_rules(spark: SparkSession, rules: Source) -> DataFrame:
    """Load a snapshot of the rules from Parquet files or a JDBC URL."""
    if isinstance(rules, str) and rules.startswith("jdbc:"):
        rules = open_store(spark, rules).read(RULES)
    return materialize_as_table(open_table(spark, rules, RULES.name))
