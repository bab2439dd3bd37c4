"""User-defined business rules written as SQL conditions.

Spark parses and evaluates them. This module inlines their function calls, keeps decimal
arithmetic exact, and rejects rules that could fail a job or read data outside the current row.
"""

import re
from collections.abc import Callable, Collection, Iterable, Mapping
from dataclasses import dataclass
from functools import reduce
from typing import Generic, NamedTuple, TypeVar

from pyspark.errors import PySparkException
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rillwork.operators.exact_arithmetic import ExactArithmetic
from rillwork.plans.inspection import find_implicit_casts
from rillwork.session import using_settings

# Rules become part of the query plan, so limit how many are evaluated in one pass over the rows.
RULES_PER_PASS = 500

# With this setting, arithmetic keeps every decimal place or fails; it never rounds.
_EXACT_DECIMAL_SETTINGS = {"spark.sql.decimalOperations.allowPrecisionLoss": "false"}

_KEYWORDS = {"and", "or", "not", "like", "null", "true", "false"}
_TOKEN = re.compile(
    r"""(?P<text>'(?:[^']|'')*')
      | (?P<number>(?:\d+\.?\d*|\.\d+)(?:e[+-]?\d{1,4})?)
      | (?P<symbol>is\s+(?:not\s+)?null\b|<>|[<>!]=|[-+*=<>(),])
      | (?P<name>[a-z_]\w*)
      | (?P<stray>\S)""",
    re.VERBOSE | re.IGNORECASE | re.ASCII,
)
_BODY_TOKEN = re.compile(
    r"""r'[^']*' | '(?:[^'\\]|\\.|'')*' | "(?:[^"\\]|\\.)*" | is\s+(?:not\s+)?null\b
      | (?:\d+\.?\d*|\.\d+)(?:e[+-]?\d+)?\w* | \w+ | -> | [<>=!|]+ | \S""",
    re.VERBOSE | re.IGNORECASE,
)
_COMPARISON = re.compile(r"<>|[<>!]?=|[<>]")
_NULL_TEST = re.compile(r"is\s.*", re.IGNORECASE | re.DOTALL)
_SEPARATORS = {",", "and", "or", "not", "like", "case", "when", "then", "else", "end"}

# Tokenized SQL, with a nested list for each pair of parentheses.
Tokens = list["str | Tokens"]

Compiled = TypeVar("Compiled")


class InvalidRule(ValueError):
    """Raised when a rule's text is invalid. The message gives the reason."""


@dataclass(frozen=True)
class RuleFunction:
    """A function that rules call by name, with comma-separated `parameters`.

    `body` is a SQL expression over the parameters, or a callable that builds one from the argument
    SQL. It is inlined at each call site, so arguments keep their types and are never rounded.
    """

    name: str
    parameters: str
    body: str | Callable[..., str]

    def applied_to(self, arguments: list[Tokens]) -> Tokens:
        """Return the body with the arguments substituted for the parameters."""
        param_names = self.parameters.lower().replace(",", " ").split()
        if len(arguments) != len(param_names):
            raise InvalidRule(f"{self.name} takes {len(param_names)} arguments")
        if callable(self.body):
            return [self.body(*map(sql_of, arguments))]
        return tokenize_sql(self.body, dict(zip(param_names, arguments)))


IS_DISCOUNT = RuleFunction(
    "is_discount", "discount, price, price_limit", "discount * price < price_limit"
)


class SkippedRule(NamedTuple):
    """A rule that failed to compile, with the reason."""

    rule_id: int
    rule_text: str | None
    problem: str


@dataclass(frozen=True)
class RuleSet(Generic[Compiled]):
    """A table's compiled rules, keyed by ID, and the invalid rules that were skipped."""

    valid: Mapping[int, Compiled]
    invalid: list[SkippedRule]

    @classmethod
    def load(
        cls,
        rule_texts: DataFrame,
        applies_to: str,
        compile_rule: Callable[[str], Compiled],
    ) -> "RuleSet[Compiled]":
        """Compile the rules that apply to the given table."""
        rules_df = rule_texts.where(F.col("applies_to") == applies_to)
        return cls.of(rules_df.select("rule_id", "rule_text"), compile_rule)

    @classmethod
    def of(
        cls, texts: DataFrame, compile_rule: Callable[[str], Compiled]
    ) -> "RuleSet[Compiled]":
        """Compile (ID, text) rows. Invalid rules are recorded and skipped instead of raising."""
        valid, invalid = {}, []
        for rule_id, text in sorted(texts.collect(), key=lambda row: row[0]):
            try:
                if not text:
                    raise InvalidRule("the text is empty")
                valid[rule_id] = compile_rule(text)
            except InvalidRule as error:
                invalid.append(SkippedRule(rule_id, text, str(error)))
        return cls(valid, invalid)


class ConditionLanguage:
    """The subset of SQL allowed in rules.

    Supports the given columns and functions, literals, `+`, `-`, `*`, comparisons, LIKE, IS NULL,
    AND, OR, NOT and parentheses.
    """

    def __init__(self, df: DataFrame, *functions: RuleFunction):
        self._readable = df
        self._functions = {function.name.lower(): function for function in functions}
        self._names = {
            *(name.lower() for name in df.columns),
            *self._functions,
            *_KEYWORDS,
        }

    def compile(self, text: str, count_cols: Collection[str] = ()) -> str:
        """Compile the condition to Spark SQL with decimal literals, or raise `InvalidRule`.

        `count_cols` lists extra integer columns that inlined function calls may reference.
        """
        tokens, in_like_pattern = [], False
        for match in _TOKEN.finditer(text):
            kind, token = match.lastgroup, match.group()
            if kind == "stray" or (kind == "name" and token.lower() not in self._names):
                raise InvalidRule(f"unknown name or symbol: {token}")
            if kind == "text":
                token = _escape_literal(token, in_like_pattern)
            tokens.append(f"{token}BD" if kind == "number" else token)
            in_like_pattern = token.lower() == "like" or (
                in_like_pattern and token == "("
            )
        try:
            expanded = self._expanded(_nest_tokens(tokens))
            df = self._readable.selectExpr(
                "*", *(f"0L AS {name}" for name in count_cols)
            )
            sql = sql_of(_rewrite_exact_arithmetic(expanded, ExactArithmetic(df)))
            validate_condition(sql, df)
        except RecursionError as error:
            raise InvalidRule("nested too deeply") from error
        return f"({sql})"

    def _expanded(self, tokens: Tokens) -> Tokens:
        expanded = []
        token_iter = (self._expanded(t) if isinstance(t, list) else t for t in tokens)
        for token in token_iter:
            if isinstance(token, str) and (
                function := self._functions.get(token.lower())
            ):
                if not isinstance(args := next(token_iter, None), list):
                    raise InvalidRule(f"{token} lacks its arguments")
                token = function.applied_to(
                    split_tokens(args, ",".__eq__)[::2] if args else []
                )
            expanded.append(token)
        return expanded


def _rewrite_exact_arithmetic(tokens: Tokens, arithmetic: ExactArithmetic) -> Tokens:
    rewritten = [
        _rewrite_exact_arithmetic(t, arithmetic) if isinstance(t, list) else t
        for t in tokens
    ]
    parts = [sql_of(part) for part in split_tokens(rewritten, ends_operand)]
    for i in range(1, len(parts), 2):
        left, op, right = parts[i - 1 : i + 2]
        if _NULL_TEST.fullmatch(op):
            parts[i - 1] = arithmetic.sign_of(left) or left
        elif _COMPARISON.fullmatch(op):
            if sign := arithmetic.sign_of(f"({left}) - ({right})"):
                parts[i - 1], parts[i + 1] = sign, "0"
    return [part for part in parts if part]


def validate_condition(sql: str, df: DataFrame) -> None:
    """Raise `InvalidRule` unless `sql` is a well-typed boolean expression over `df`."""
    try:
        result_df = df.selectExpr(f"{sql} AS verdict")
    except PySparkException as error:
        raise InvalidRule(f"not well formed: {error.getCondition()}") from error
    if result_df.dtypes != [("verdict", "boolean")]:
        raise InvalidRule("not a condition")
    # Spark implicitly casts between strings, numbers and booleans, which can fail at runtime.
    for source, target in find_implicit_casts(result_df):
        if source not in ("void", target) and {source, target} & {"string", "boolean"}:
            raise InvalidRule(f"{source} is used as {target}")


def tokenize_sql(sql: str, replacements: Mapping[str, str | Tokens]) -> Tokens:
    """Tokenize SQL, substituting identifiers from `replacements` (keyed by lowercase name)."""
    return _nest_tokens(
        replacements.get(token.lower(), token) for token in _BODY_TOKEN.findall(sql)
    )


def ends_operand(token: str) -> bool:
    """Return whether a token has lower precedence than the arithmetic operators."""
    is_predicate = _COMPARISON.fullmatch(token) or _NULL_TEST.fullmatch(token)
    return bool(is_predicate) or token.lower() in _SEPARATORS


def _nest_tokens(tokens: Iterable[str | Tokens]) -> Tokens:
    stack: list[Tokens] = [[]]
    for token in tokens:
        if token == "(":
            stack.append([])
        elif token != ")":
            stack[-1].append(token)
        elif len(stack) > 1:
            stack[-2].append(stack.pop())
        else:
            raise InvalidRule("a parenthesis closes nothing")
    if len(stack) > 1:
        raise InvalidRule("a parenthesis is not closed")
    return stack[0]


def split_tokens(tokens: Tokens, is_separator: Callable[[str], bool]) -> list[Tokens]:
    """Split tokens on separators, keeping the separators at the odd indices."""
    parts: list[Tokens] = [[]]
    for token in tokens:
        if isinstance(token, str) and is_separator(token):
            parts += [[token], []]
        else:
            parts[-1].append(token)
    return parts


def sql_of(tokens: Tokens) -> str:
    """Render tokens as a SQL string."""
    return " ".join(f"({sql_of(t)})" if isinstance(t, list) else t for t in tokens)


def _escape_literal(literal: str, is_like_pattern: bool) -> str:
    """Escape a literal so Spark neither interprets backslashes nor substitutes `${name}`."""
    escaped = literal.replace("\\", "\\" * (4 if is_like_pattern else 2))
    return escaped.replace("$", r"\u0024")


def with_rule_results(rows: DataFrame, expressions: Mapping[str, str]) -> DataFrame:
    """Add a column per SQL expression to a batch or streaming DataFrame, using exact decimals."""
    with using_settings(rows.sparkSession, _EXACT_DECIMAL_SETTINGS):
        return rows.withColumns(
            {name: F.expr(sql) for name, sql in expressions.items()}
        )


def evaluate_rules(rows: DataFrame, conditions: Mapping[int, str]) -> DataFrame:
    """Return one row per input row and rule, with `rule_id` and a nullable boolean `verdict`."""
    rules = list(conditions.items())
    offsets = range(0, max(len(rules), 1), RULES_PER_PASS)
    batches = (dict(rules[offset : offset + RULES_PER_PASS]) for offset in offsets)
    return reduce(DataFrame.union, (_evaluate_rules(rows, batch) for batch in batches))


def _evaluate_rules(rows: DataFrame, conditions: Mapping[int, str]) -> DataFrame:
    rule_ids = F.lit(list(conditions)).cast("array<bigint>")
    array_sql = f"CAST(array({', '.join(conditions.values())}) AS array<boolean>)"
    result_df = with_rule_results(rows, {"_verdicts": array_sql}).select(
        *rows.columns, F.posexplode("_verdicts").alias("rule_id", "verdict")
    )
    return result_df.withColumn("rule_id", F.get(rule_ids, "rule_id"))


def is_discount(discount: Column, price: Column, price_limit: Column) -> Column:
    """Return a boolean column for whether the discounted price is strictly below the limit."""
    return price * discount < price_limit
