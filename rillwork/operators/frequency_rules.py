"""Rules that count events, such as `event_count('1','hour',fields('userid,ip')) >= 100`."""

import hashlib
import re
from collections.abc import Collection, Iterable, Mapping, Sequence
from dataclasses import dataclass, replace
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rillwork.functions.numbers import MAX_LONG
from rillwork.functions.text import composite_key_sql
from rillwork.functions.times import DAY, MICROSECOND, MILLISECOND, UNITS
from rillwork.operators.rules import (
    ConditionLanguage,
    InvalidRule,
    RuleFunction,
    validate_condition,
    with_rule_results,
)

THRESHOLD_RULE = re.compile(
    r"event_count\('(?P<period>[0-9]{1,999})','(?P<unit>[^']*)',fields\('(?P<fields>[^']*)'\)\)"
    r" >= (?P<threshold>[0-9]{1,999})"
)

# Exceeds the gap between any two timestamps, but can be added in microseconds without overflow.
_UNBOUNDED_PERIOD = 100_000 * 365 * DAY


@dataclass(frozen=True)
class EventCount:
    """A count of the events within `period`, grouped by `fields`.

    `fields` holds comma-separated column names, or a single SQL expression if `is_sql` is set.
    """

    fields: str
    period: timedelta
    is_sql: bool = False

    @classmethod
    def of(cls, fields: str, period: int, unit: str) -> "EventCount":
        """Build a count, raising `InvalidRule` if any argument is invalid."""
        if unit not in UNITS:
            raise InvalidRule(f"unknown unit: {unit}")
        if period < 1:
            raise InvalidRule("the period must be positive")
        if not all(fields.split(",")):
            raise InvalidRule("a field name is empty")
        return cls(fields, min(period, _UNBOUNDED_PERIOD // UNITS[unit]) * UNITS[unit])

    def key(self, columns: Collection[str]) -> str:
        """Return SQL for the grouping key as a string."""
        return (
            f"string({self.fields})"
            if self.is_sql
            else composite_key_sql(self.fields, columns)
        )

    @property
    def counter_id(self) -> int:
        """Return a stable hash of the period and fields, so saved counts survive rule changes."""
        signature = f"{self.period // MILLISECOND}:{self.fields}".encode()
        return int.from_bytes(hashlib.sha256(signature).digest()[:7])


class SharedCounters:
    """Prepares events so a `Counter` using `KEYS` and `PERIOD` computes many counts in one pass."""

    KEYS = ("counter_key", "counter_id")
    PERIOD = "counter_period"

    def __init__(self, counts: Iterable[EventCount], columns: Collection[str]):
        self._counts = {count.counter_id: count for count in counts}
        self._readable = columns

    def fan_out(self, events: DataFrame, *columns: str) -> DataFrame:
        """Emit `columns` once per event and distinct counter, adding its id, key and period."""
        structs = ", ".join(
            f"struct({counter_id}L, {count.key(self._readable)}, {count.period // MICROSECOND}L)"
            for counter_id, count in self._counts.items()
        )
        struct_type = (
            f"struct<counter_id: bigint, counter_key: string, {self.PERIOD}: bigint>"
        )
        counters = F.expr(f"CAST(array({structs}) AS array<{struct_type}>)")
        return events.select(*columns, F.inline(counters))


@dataclass(frozen=True)
class FrequencyRule:
    """Alerts on an event whose count is at least `threshold`."""

    count: EventCount
    threshold: int

    def __post_init__(self):
        if self.threshold < 1:
            raise InvalidRule("the threshold must be positive")

    @classmethod
    def from_text(cls, text: str) -> "FrequencyRule":
        """Read a rule that has exactly the form `event_count('P','U',fields('F')) >= T`."""
        parts = THRESHOLD_RULE.fullmatch(text)
        if not parts:
            raise InvalidRule("not of the form event_count('P','U',fields('F')) >= T")
        count = EventCount.of(parts["fields"], int(parts["period"]), parts["unit"])
        return cls(count, min(int(parts["threshold"]), MAX_LONG))


def rule_alerts(counts_df: DataFrame, rules: Mapping[int, FrequencyRule]) -> DataFrame:
    """Emit each fanned-out row once per `rule_id` whose threshold its `period_count` reaches."""
    rule_exprs = ", ".join(
        f"if(counter_id = {rule.count.counter_id} AND period_count >= {rule.threshold}, "
        f"{rule_id}L, NULL)"
        for rule_id, rule in rules.items()
    )
    rule_ids = F.expr(f"explode(CAST(array({rule_exprs}) AS array<bigint>))")
    return counts_df.withColumn("rule_id", rule_ids).where("rule_id IS NOT NULL")


@dataclass(frozen=True)
class CompoundRule:
    """An arbitrary condition on an event's `fields` and on counts exposed as named columns."""

    condition: str
    fields: Sequence[str]
    count_columns: Mapping[EventCount, str]

    @classmethod
    def from_text(
        cls, text: str, df: DataFrame, *functions: RuleFunction
    ) -> "CompoundRule":
        """Compile a condition that may call `event_count` wherever a number is allowed.

        The grouping key may be `fields('a,b')` or any expression, including calls to `functions`.
        """
        columns: dict[EventCount, str] = {}

        def register_count(period: str, unit: str, key: str) -> str:
            if not re.fullmatch("'[0-9]{1,999}'", period):
                raise InvalidRule(f"not a period: {period}")
            validate_condition(f"({key}) IS NULL", df)
            count = EventCount.of("key", int(_unquote(period)), _unquote(unit))
            count = replace(count, fields=key, is_sql=True)
            return columns.setdefault(count, f"count_{len(columns) + 1}")

        def build_key_sql(names: str) -> str:
            if not all(_unquote(names).split(",")):
                raise InvalidRule("a field name is empty")
            return composite_key_sql(_unquote(names), df.columns)

        count_function = RuleFunction(
            "event_count", "period, unit, key", register_count
        )
        language = ConditionLanguage(
            df,
            *functions,
            count_function,
            RuleFunction("fields", "names", build_key_sql),
        )
        condition = language.compile(text, columns.values())
        referenced_columns = [
            name for name in df.columns if name.lower() in condition.lower()
        ]
        return cls(condition, referenced_columns, columns)

    def __post_init__(self):
        if not self.count_columns:
            raise InvalidRule("the rule counts nothing")

    def alerts(self, counts_df: DataFrame, event_id: str) -> DataFrame:
        """Pivot the fanned-out rows to one row per event and return those matching the condition.

        Each count is returned as `count_<n>`, and its grouping key as `count_<n>_key`.
        """
        pivot_exprs = {
            f"{column}{suffix}": f"max(if(counter_id = {count.counter_id}, {source}, NULL))"
            for count, column in self.count_columns.items()
            for suffix, source in (("", "period_count"), ("_key", "counter_key"))
        }
        counts = [F.expr(sql).alias(name) for name, sql in pivot_exprs.items()]
        fields = [F.max(name).alias(name) for name in self.fields]
        events = counts_df.groupBy(event_id).agg(*fields, *counts)
        alerts_df = with_rule_results(events, {"_alerts": self.condition}).where(
            "_alerts"
        )
        return alerts_df.select(event_id, *pivot_exprs)


def _unquote(literal: str) -> str:
    if not re.fullmatch("'[^']*'", literal):
        raise InvalidRule(f"not a plain text: {literal}")
    return literal[1:-1]
