"""Tests for parsing, validation and exact evaluation of text rules."""

from collections import Counter
from datetime import timedelta
from decimal import ROUND_HALF_UP, Decimal, localcontext

import duckdb
import pytest

from rillwork.jobs.actions.history import apply_compound_rule
from rillwork.jobs.actions.streams import NETWORK
from rillwork.jobs.payments import text_rules
from rillwork.jobs.rule_reports import INVALID_RULES
from rillwork.operators import rules as rule_language
from rillwork.operators.frequency_rules import EventCount, FrequencyRule
from rillwork.operators.rules import (
    ConditionLanguage,
    InvalidRule,
    RuleFunction,
    evaluate_rules,
)
from rillwork.sinks import open_store
from rillwork.sources.bounded import from_records
from rillwork.sources.tables import SCHEMAS
from tests.support import StreamFixture, assert_rows, at, run_sql, collect_tuples

PAYMENT = (
    1,
    at(0),
    "o'k\\",
    "app",
    Decimal("180.00"),
    Decimal("0.35"),
    Decimal("63.00"),
    None,
)

EXPECTED_VERDICTS = {
    "is_discount(0.1, 20, 100)": True,
    "is_discount(0.3, 10, 3)": False,
    "is_discount(discount, price, price_limit)": False,
    "IS_DISCOUNT(price, discount, price_limit + 0.000000000000001)": True,
    "is_discount(0.999999, 9999999999999999.99, 9999989999999999.99000002)": True,
    "is_discount(0.999999, 9999999999999999.99, 9999989999999999.99000001)": False,
    "is_discount(-999, 9999999999999999.99, 0)": True,
    "is_discount(NULL, price, 100)": None,
    "is_discount(discount, price, NULL)": None,
    "price * price * discount * 0.0000001 = 0.001134": True,
    "2147483647 + 1 > 1e9 AND 1e-1 + .2 = 0.3": True,
    "channel = 'APP' OR NOT (-price < 0)": False,
    "channel NOT LIKE 'a_' AND (channel) like ('a%')": True,
    "userid = 'o''k\\' AND userid LIKE '%\\'": True,
    "userid IS NOT NULL AND (price > NULL OR false)": None,
    "channel LIKE NULL": None,
    "price * 1e40 + 1e-40 > 18e41 AND NOT price * 1e40 IS NULL": True,
    "price * price * price * NULL > 0": None,
    "'${env:PATH}' LIKE '_{env:PATH}'": True,
}
INVALID_TEXTS = [
    "price * > 10",
    "price + 1",
    "channel",
    "*",
    " ",
    "price > 1) OR (price < 1",
    "price > 1, price < 1",
    "price > 1 channel",
    "channel = 'open",
    "loyalty_tier = 3",
    "disputed",
    "is_premium(price)",
    "is_discount(discount, price)",
    "is_discount(channel, price, 1)",
    "price / 2 > 1",
    "price IN (1)",
    "abs(price) > 1",
    "(SELECT true)",
    "channel > 5",
    "price = 'abc'",
    "price LIKE '1%'",
    "price NOT = 1",
    "price * price * price > 1 2",
    "NOT price",
    "NOT channel",
    "is_discount(true, price, 1)",
]


def test_rules_use_exact_arithmetic_and_three_valued_logic(spark):
    language = text_rules.build_payment_language(spark)
    conditions = dict(enumerate(map(language.compile, EXPECTED_VERDICTS)))
    verdicts_df = evaluate_rules(
        from_records(spark, [PAYMENT], SCHEMAS["payments"]), conditions
    )
    actual = dict(collect_tuples(verdicts_df.select("rule_id", "verdict")))
    assert {
        text: actual[i] for i, text in enumerate(EXPECTED_VERDICTS)
    } == EXPECTED_VERDICTS


@pytest.mark.parametrize("text", INVALID_TEXTS)
def test_rejects_invalid_rule_text(spark, text):
    with pytest.raises(InvalidRule):
        text_rules.build_payment_language(spark).compile(text)


def test_rules_support_custom_functions(spark):
    df = from_records(spark, [3, 4], "n int")
    language = ConditionLanguage(df, RuleFunction("is_even", "n", "n % 2 = 0"))
    verdicts_df = evaluate_rules(df, {7: language.compile("is_even(n + 1)")})
    assert_rows(verdicts_df, [(3, 7, True), (4, 7, False)])


def verdicts_from_duckdb(data_dir):
    """Map each stored payment rule to its (payment_id, verdict) rows, or None if it is invalid."""
    rules = run_sql(
        data_dir,
        "SELECT rule_id, rule_text FROM rule_texts WHERE applies_to = 'payments'",
    )
    macro = "CREATE MACRO is_discount(a, b, c) AS a * b < c"
    payments_sql = (
        "SELECT DISTINCT * REPLACE (price::decimal(20,2) AS price) FROM payments"
    )
    verdicts = {}
    for rule_id, text in collect_tuples(rules):
        try:
            table = run_sql(
                data_dir, f"{macro}; SELECT payment_id, {text} FROM ({payments_sql})"
            )
            verdicts[rule_id] = (
                collect_tuples(table) if table.schema.types[1] == "bool" else None
            )
        except duckdb.ProgrammingError:
            verdicts[rule_id] = None
    return verdicts


def test_stored_rules_match_duckdb(spark, sample_dir):
    hits, counts = [], []
    for rule_id, rows in verdicts_from_duckdb(sample_dir).items():
        hits += [(rule_id, payment_id) for payment_id, verdict in rows or [] if verdict]
        totals = [
            rows and sum(v is verdict for _, v in rows)
            for verdict in (True, False, None)
        ]
        counts.append((rule_id, rows is not None, *totals))
    assert hits
    assert_rows(text_rules.payment_rule_backtest(spark, sample_dir), counts)
    assert_rows(text_rules.payment_rule_hits_stream(spark, sample_dir), hits)


def compute_exact_verdicts(price, discount, price_limit, round_to_cents=False):
    """Evaluate the edge-case dataset's payment rules with Python decimal arithmetic."""

    def eval_nullable(*operands, predicate):
        return None if None in operands else bool(predicate())

    def multiply(a, b):
        return (
            (a * b).quantize(Decimal("0.01"), ROUND_HALF_UP)
            if round_to_cents
            else a * b
        )

    p = price
    d = discount
    large_limit = Decimal("9" * 47 + ".995")
    with localcontext(prec=200):
        return [
            eval_nullable(p, d, predicate=lambda: multiply(d * d, p) < p * d * d),
            eval_nullable(
                p, predicate=lambda: multiply(Decimal("0.99999999999"), p) < p
            ),
            eval_nullable(p, d, predicate=lambda: multiply(d, p) < p * p),
            eval_nullable(p, predicate=lambda: p**3 > 0),
            eval_nullable(p, price_limit, predicate=lambda: price_limit > 0),
            eval_nullable(
                p, d, predicate=lambda: multiply(-p * p, p * d) < large_limit
            ),
            eval_nullable(p, d, predicate=lambda: multiply(d, p) < Decimal("22.05")),
        ]


def test_rules_beyond_38_digits_match_python_across_passes(
    spark, awkward_dir, monkeypatch
):
    monkeypatch.setattr(rule_language, "RULES_PER_PASS", 3)
    sql = "SELECT DISTINCT payment_id, price, discount, price_limit FROM payments"
    payments = collect_tuples(run_sql(awkward_dir, sql))

    def compute_verdicts(round_to_cents):
        return {
            (rule_id, payment_id): verdict
            for payment_id, *values in payments
            for rule_id, verdict in enumerate(
                compute_exact_verdicts(*values, round_to_cents), 100
            )
        }

    current = compute_verdicts(False)
    proposed = compute_verdicts(True)
    totals = Counter((rule_id, verdict) for (rule_id, _), verdict in current.items())
    counts = [
        (n, True, totals[n, True], totals[n, False], totals[n, None])
        for n in range(100, 107)
    ]
    assert_rows(text_rules.payment_rule_backtest(spark, awkward_dir), counts)
    hits = [key for key, verdict in current.items() if verdict]
    assert_rows(text_rules.payment_rule_hits_stream(spark, awkward_dir), hits)
    changed = [
        (*k, "gained" if v else "lost") for k, v in proposed.items() if v != current[k]
    ]
    assert {effect for *_, effect in changed} == {"gained", "lost"}
    assert_rows(text_rules.payment_rule_function_trial(spark, awkward_dir), changed)


def test_trial_reports_rules_valid_in_only_one_function_set(spark, tmp_path):
    rule_rows = [
        (1, "payments", "is_premium(price * 3)"),
        (2, "payments", "is_discount(1, 1, 2)"),
    ]
    rules_df = from_records(spark, rule_rows, SCHEMAS["rule_texts"])
    payments_df = from_records(spark, [PAYMENT] * 2, SCHEMAS["payments"])
    proposed = text_rules.PROPOSED_FUNCTIONS[1:]
    diff_df = text_rules.try_rule_functions(
        spark, payments_df, rules_df, str(tmp_path), proposed
    )
    assert_rows(diff_df, [(1, 1, "gained"), (2, 1, "lost")])
    for name, rule_id in ("current", 1), ("proposed", 2):
        df = open_store(spark, str(tmp_path)).read(
            INVALID_RULES.named(f"invalid_{name}_rules")
        )
        assert_rows(df.select("rule_id"), [(rule_id,)])


def test_job_runs_and_reports_errors_without_valid_rules(spark, tmp_path):
    rule_rows = [
        (1, "payments", None),
        (2, "payments", "tier = 3"),
        (3, "refunds", "price > 0"),
    ]
    rules_df = from_records(spark, rule_rows, SCHEMAS["rule_texts"])
    stream = StreamFixture(tmp_path, "payments")
    job = stream.run(
        lambda *args: text_rules.apply_payment_rules(spark, *args, rules_df), [PAYMENT]
    )
    errors = [
        (1, None, "the text is empty"),
        (2, "tier = 3", "unknown name or symbol: tier"),
    ]
    assert_rows(job.output.read(INVALID_RULES), errors)
    assert_rows(job.output.read(text_rules.HITS), [])


def test_parses_frequency_rule():
    rule = FrequencyRule.from_text(
        "event_count('10','minute',fields('ip,userid')) >= 60"
    )
    assert rule == FrequencyRule(EventCount("ip,userid", timedelta(minutes=10)), 60)
    assert EventCount.of("ip", 10**30, "day").period > timedelta(days=365 * 10_000)


@pytest.mark.parametrize(
    "text",
    [
        "event_count('1','hour',fields('ip')) >= 0",
        "event_count('1','hour',fields('ip')) >= 5\n",
        "event_count('1','hour',fields('ip')) > 5",
        "event_count('1','hour',fields('')) >= 5",
        "event_count('1','Hour',fields('ip')) >= 5",
        "event_count('-1','hour',fields('ip')) >= 5",
    ],
)
def test_rejects_malformed_frequency_rules(text):
    with pytest.raises(InvalidRule):
        FrequencyRule.from_text(text)


def test_compound_rule_allows_event_count_in_any_position(spark):
    rows = [(n, at(40 * n), None, "u", "here", None, "tap") for n in range(4)]
    actions_df = from_records(spark, rows, SCHEMAS["user_actions"])
    minute_count = "event_count('1','minute',fields('ip'))"
    all_time_count = f"event_count('{10**30}','day',fields('userid'))"
    rule = f"ip LIKE 'h%' AND {minute_count} > 1 AND {minute_count} * 1.5 <= {all_time_count}"
    assert_rows(apply_compound_rule(spark, actions_df, rule), [(2, 2, 3), (3, 2, 4)])
    for text in ("ip = 'here'", f"{minute_count} + 1", f"{minute_count} = ip"):
        with pytest.raises(InvalidRule):
            apply_compound_rule(spark, actions_df, text)


def test_event_count_supports_custom_key_function(spark):
    addresses = ["10.0.0.1", "10.0.0.2", "10.0.0:9", "10.0.1.1", None, ":1"]
    rows = [
        (n, at(n), None, "u", address, None, "tap")
        for n, address in enumerate(addresses)
    ]
    actions_df = from_records(spark, rows, SCHEMAS["user_actions"])
    rule = "event_count('1', 'hour', network(ip)) > 1"
    assert_rows(
        apply_compound_rule(spark, actions_df, rule, [NETWORK]),
        [(1, 2), (2, 3), (5, 2)],
    )
    for text in (
        rule,
        "event_count('1','hour',ip + 1) > 1",
        "event_count(1,'hour',ip) > 1",
    ):
        with pytest.raises(InvalidRule):
            apply_compound_rule(spark, actions_df, text)
