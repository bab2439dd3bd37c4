"""Exact comparisons of decimal expressions beyond Spark's 38-digit precision limit.

A comparison that could exceed the limit is evaluated in Spark first. Only rows that overflow fall
back to a Python UDF, which evaluates the formula with the row's values substituted.
"""

import ast
import decimal
import operator
import re
from collections.abc import Mapping
from decimal import Decimal
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType, IntegralType

MAX_DIGITS = 38

_EXACT_SIGN_UDF = "rillwork_exact_sign"
_NUMBER = re.compile(r"(?<![\w.])((?:\d+\.?\d*|\.\d+)(?:e[+-]?\d+)?)(?:bd)?")
_OPERATIONS = {
    ast.Add: ("try_add", operator.add),
    ast.Sub: ("try_subtract", operator.sub),
    ast.Mult: ("try_multiply", operator.mul),
}


class _Term(NamedTuple):
    """A null-on-overflow SQL expression, its integer digits and scale, and if it can overflow."""

    sql: str
    whole: int
    places: int
    is_wide: bool = False

    def checked(self) -> "_Term":
        sql = self.sql if self.places <= MAX_DIGITS else _NULL_TERM.sql
        return self._replace(
            sql=sql, is_wide=self.is_wide or self.whole + self.places > MAX_DIGITS
        )


_NULL_TERM = _Term("CAST(NULL AS decimal(1,0))", 1, 0)


class ExactArithmetic:
    """Rewrites formulas built from numeric columns, literals, `+`, `-`, `*` and `round`."""

    def __init__(self, df: DataFrame):
        self._spark = df.sparkSession
        self._terms = {"null": _NULL_TERM}
        for field in df.schema:
            dtype, name = field.dataType, field.name.lower()
            if isinstance(dtype, DecimalType):
                self._terms[name] = _Term(
                    name, dtype.precision - dtype.scale, dtype.scale
                )
            elif isinstance(dtype, IntegralType):
                self._terms[name] = _Term(f"CAST({name} AS decimal(19,0))", 19, 0)

    def sign_of(self, sql: str) -> str | None:
        """Return SQL for a formula's exact sign, or None if unsupported or unable to overflow."""
        if "'" in sql:
            return None
        formula = _NUMBER.sub(r"('\1')", sql.lower())
        try:
            term = _infer_term(ast.parse(formula, mode="eval").body, self._terms)
        except (SyntaxError, LookupError):
            return None
        if not term.is_wide:
            return None

        self._spark.udf.register(_EXACT_SIGN_UDF, F.arrow_udf(_exact_signs, "double"))
        # concat returns null if any value is null, matching the formula's null propagation.
        parts = [
            (
                f"""\"'", CAST({part} AS string), "'\""""
                if part in self._terms
                else f'"{part}"'
            )
            for part in re.split(
                rf"\b({'|'.join(map(re.escape, self._terms))})\b", formula
            )
        ]
        udf_input = f"if({term.sql} IS NULL, concat({', '.join(parts)}), NULL)"
        return f"coalesce(sign({term.sql}), {_EXACT_SIGN_UDF}({udf_input}))"


def _infer_term(node: ast.expr, terms: Mapping[str, _Term]) -> _Term:
    match node:
        case ast.Name(name):
            return terms[name]
        case ast.Constant(str(number)):
            integer, _, fraction = f"{Decimal(number):f}".partition(".")
            term = _Term(
                f"{integer}.{fraction}BD", len(integer), len(fraction)
            ).checked()
            return term._replace(sql=_NULL_TERM.sql) if term.is_wide else term
        case ast.UnaryOp(ast.UAdd() | ast.USub() as sign, operand):
            term = _infer_term(operand, terms)
            return (
                term._replace(sql=f"negative({term.sql})")
                if type(sign) is ast.USub
                else term
            )
        case ast.Call(
            ast.Name("round"), [operand, ast.Constant(str(scale))]
        ) if scale.isdigit():
            term = _infer_term(operand, terms)
            sql = (
                f"round({term.sql}, {scale})" if int(scale) < term.places else term.sql
            )
            return _Term(
                sql, term.whole + 1, min(term.places, int(scale)), term.is_wide
            ).checked()
        case ast.BinOp(left, operation, right):
            a = _infer_term(left, terms)
            b = _infer_term(right, terms)
            combine = operator.add if type(operation) is ast.Mult else max
            sql = f"{_OPERATIONS[type(operation)][0]}({a.sql}, {b.sql})"
            digits = combine(a.whole, b.whole) + 1, combine(a.places, b.places)
            return _Term(sql, *digits, a.is_wide or b.is_wide).checked()
    raise LookupError("not a formula")


def _exact_signs(formulas: pa.Array) -> pa.Array:
    def sign(formula: str) -> float:
        return float(_evaluate(ast.parse(formula, mode="eval").body).compare(0))

    with decimal.localcontext(
        prec=decimal.MAX_PREC, Emax=decimal.MAX_EMAX, Emin=decimal.MIN_EMIN
    ):
        return pa.array(
            [formula and sign(formula) for formula in formulas.to_pylist()], "double"
        )


def _evaluate(node: ast.expr) -> Decimal:
    match node:
        case ast.UnaryOp(sign, operand):
            return -_evaluate(operand) if type(sign) is ast.USub else _evaluate(operand)
        case ast.Call(_, [operand, scale]):
            return _evaluate(operand).quantize(
                Decimal(f"1e-{scale.value}"), decimal.ROUND_HALF_UP
            )
        case ast.BinOp(left, operation, right):
            return _OPERATIONS[type(operation)][1](_evaluate(left), _evaluate(right))
    return Decimal(node.value)
