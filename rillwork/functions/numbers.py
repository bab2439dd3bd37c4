"""Exact integer arithmetic that fails on overflow, whether or not ANSI mode is on."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from rillwork.functions.expressions import Expression, as_column

WIDE_INTEGER = "decimal(38,0)"
MAX_LONG = 2**63 - 1


def widen_to_decimal(value: Expression) -> Column:
    """Cast an integer to decimal so that partial sums cannot overflow in any summation order."""
    return as_column(value).cast(WIDE_INTEGER)


def to_long_exact(value: Expression) -> Column:
    """Cast a widened integer to bigint, failing the job on overflow."""
    value = as_column(value)
    overflow = F.raise_error("integer overflow: a result does not fit in 64 bits")
    return F.when(value.isNotNull(), F.coalesce(value.try_cast("bigint"), overflow))


def exact_add(left: Expression, right: Expression) -> Column:
    """Add two 64-bit integers, failing the job on overflow instead of wrapping around."""
    left, right = as_column(left), as_column(right)
    return F.coalesce(
        F.try_add(left, right), to_long_exact(widen_to_decimal(left) + right)
    )


def truncating_divide(dividend: Expression, divisor: Expression) -> Column:
    """Divide integers, rounding toward zero: -13 divided by 2 is -6."""
    return F.call_function("div", as_column(dividend), as_column(divisor))


def floor_to(value: Expression, step: int) -> Column:
    """Round the integer `value` down to a multiple of `step`, toward negative infinity."""
    value = as_column(value)
    return value - F.pmod(value, F.lit(step))
