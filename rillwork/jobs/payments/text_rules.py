"""Compile and evaluate payment rules defined as text expressions."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rillwork.jobs.payments.discounts import AMOUNT
from rillwork.jobs.rule_reports import report_invalid_rules
from rillwork.operators.rules import (
    IS_DISCOUNT,
    ConditionLanguage,
    RuleFunction,
    RuleSet,
    evaluate_rules,
    with_rule_results,
)
from rillwork.plans.scratch import create_scratch_folder
from rillwork.sinks import Target, open_store
from rillwork.sinks.store import Table, Write
from rillwork.sources.bounded import from_records, empty_dataframe
from rillwork.sources.streams import open_stream
from rillwork.sources.tables import SCHEMAS, Source, open_table, read_table, table_path
from rillwork.streaming.job import StreamJob
from rillwork.streaming.replay import Replay
from rillwork.streaming.state import State

ALLOWED_COLUMNS = ["price", "discount", "price_limit", "channel", "userid"]
DISCOUNT_RULE = "is_discount(discount, price, price_limit)"

CURRENT_FUNCTIONS = (IS_DISCOUNT,)
PROPOSED_FUNCTIONS = (
    RuleFunction(
        "is_discount",
        IS_DISCOUNT.parameters,
        "round(discount * price, 2) < price_limit",
    ),
    RuleFunction("is_premium", "price", "price >= 500"),
)

HITS = Table("rule_hits", "rule_id bigint, payment_id bigint")


def build_payment_language(
    spark: SparkSession, functions: Sequence[RuleFunction] = CURRENT_FUNCTIONS
) -> ConditionLanguage:
    """Build the condition language for payment rules, registering each function by name."""
    template = empty_dataframe(spark, SCHEMAS["payments"]).select(*ALLOWED_COLUMNS)
    return ConditionLanguage(template, *functions)


def load_payment_rules(
    spark: SparkSession,
    rules: Source,
    functions: Sequence[RuleFunction] = CURRENT_FUNCTIONS,
) -> RuleSet[str]:
    """Load and validate the payment rules from a table of rule texts."""
    rule_texts = open_table(spark, rules, "rule_texts")
    return RuleSet.load(
        rule_texts, "payments", build_payment_language(spark, functions).compile
    )


def flag_payments(
    spark: SparkSession,
    source: Source,
    rule: str = DISCOUNT_RULE,
    functions: Sequence[RuleFunction] = CURRENT_FUNCTIONS,
) -> DataFrame:
    """Return each payment's exact amount, with the result of `rule` in the `eligible` column."""
    condition = build_payment_language(spark, functions).compile(rule)
    flagged = with_rule_results(
        open_table(spark, source, "payments"), {"eligible": condition}
    )
    return flagged.selectExpr(
        "payment_id", f"{AMOUNT} AS amount", "eligible"
    ).distinct()


def apply_payment_rules(
    spark: SparkSession,
    source: Source,
    output: Target,
    progress: str,
    rules: Source,
    functions: Sequence[RuleFunction] = CURRENT_FUNCTIONS,
) -> StreamJob:
    """Compile a table of rules once, then write a hit for each matching (rule, payment) pair."""
    store = open_store(spark, output)
    rule_set = load_payment_rules(spark, rules, functions)
    report_invalid_rules(rule_set, store)

    def process_batch(payments: DataFrame, _: State) -> list[Write]:
        return [HITS.append(evaluate_rules(payments, rule_set.valid).where("verdict"))]

    stream = open_stream(spark, source, "payments", in_any_order=True)
    deduplicated = stream.select("payment_id", *ALLOWED_COLUMNS).dropDuplicates(
        ["payment_id"]
    )
    return StreamJob(deduplicated, process_batch, store, progress, stateful_source=True)


def try_rule_functions(
    spark: SparkSession,
    source: Source,
    rules: Source,
    report: Target,
    proposed: Sequence[RuleFunction],
    current: Sequence[RuleFunction] = CURRENT_FUNCTIONS,
) -> DataFrame:
    """Return the hits that each stored rule would gain or lose under the `proposed` functions.

    Invalid rules are reported in a separate table for each function set.
    """
    store, valid_rules = open_store(spark, report), []
    for name, functions in ("current", current), ("proposed", proposed):
        rule_set = load_payment_rules(spark, rules, functions)
        report_invalid_rules(rule_set, store, f"invalid_{name}_rules")
        valid_rules.append(rule_set.valid)

    # Skip rules that compile to the same SQL under both function sets.
    diff_exprs = {}
    for rule_id in sorted({*valid_rules[0], *valid_rules[1]}):
        before, after = (
            f"{conditions.get(rule_id, 'false')} IS TRUE" for conditions in valid_rules
        )
        if before != after:
            diff_exprs[rule_id] = f"if(({before}) = ({after}), NULL, {after})"
    payments = open_table(spark, source, "payments").select(
        "payment_id", *ALLOWED_COLUMNS
    )
    changed = evaluate_rules(payments, diff_exprs).where("verdict IS NOT NULL")
    effect = "if(verdict, 'gained', 'lost') AS effect"
    return changed.selectExpr("rule_id", "payment_id", effect).distinct()


def payment_rule_function_trial(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the hits that change if `is_discount` rounds to cents and `is_premium` is added."""
    payments = table_path(data_dir, "payments")
    rules = table_path(data_dir, "rule_texts")
    report_dir = create_scratch_folder(spark, "rule-report")
    return try_rule_functions(spark, payments, rules, report_dir, PROPOSED_FUNCTIONS)


def discount_rule_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each payment's amount and its eligibility under the text-based discount rule."""
    return flag_payments(spark, table_path(data_dir, "payments"))


def payment_rule_hits_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay payments across a restart and return every matching (valid rule, payment) pair."""
    replay = Replay(read_table(spark, data_dir, "payments"))
    job = apply_payment_rules(
        spark, *replay.locations, table_path(data_dir, "rule_texts")
    )
    return replay.run(job).read(HITS)


def payment_rule_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each payment rule's validity and its counts of true, false and null results."""
    rule_set = load_payment_rules(spark, table_path(data_dir, "rule_texts"))
    payments = read_table(spark, data_dir, "payments").select(
        "payment_id", *ALLOWED_COLUMNS
    )
    verdicts = {"true_count": "TRUE", "false_count": "FALSE", "null_count": "NULL"}
    agg_exprs = [
        F.expr(f"count_if(verdict IS {value}) {name}")
        for name, value in verdicts.items()
    ]
    counts = (
        evaluate_rules(payments.distinct(), rule_set.valid)
        .groupBy("rule_id")
        .agg(*agg_exprs)
    )
    validity = [(rule_id, True) for rule_id in rule_set.valid]
    validity += [(rule.rule_id, False) for rule in rule_set.invalid]
    rules = from_records(spark, validity, "rule_id bigint, valid boolean")
    return rules.join(counts, "rule_id", "left").withColumns(
        {name: F.expr(f"if(valid, coalesce({name}, 0), NULL)") for name in verdicts}
    )
