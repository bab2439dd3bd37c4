"""User-defined patterns stored in a table, with one SQL condition per stage.

A condition references the current event's columns by name and an earlier stage's as
`stage.column`. Conjuncts that reference only the current event become a filter. Inequalities
involving earlier stages are solved for the event's column where possible, so that the matching
event can be found in logarithmic time.
"""

import json
import re
from collections import defaultdict
from collections.abc import Collection, Iterator, Mapping, Sequence
from contextvars import copy_context
from dataclasses import dataclass, replace
from functools import partial, reduce
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from rillwork.functions.times import MAX_EPOCH_MS, MILLISECOND
from rillwork.operators.patterns.definition import Compare, Pattern, Stage
from rillwork.operators.patterns.paths import Outcome
from rillwork.operators.patterns.sweeping import BatchMatcher
from rillwork.operators.rules import (
    ConditionLanguage,
    InvalidRule,
    RuleSet,
    Tokens,
    ends_operand,
    split_tokens,
    sql_of,
    tokenize_sql,
)
from rillwork.plans.concurrency import run_concurrently
from rillwork.sources.bounded import empty_dataframe

# Patterns are compiled into the query plan. Up to this many with the same keys share one sort.
PATTERNS_PER_PASS = 16

# Each pass ends with small jobs, so passes run concurrently to keep the cluster utilized.
_MAX_CONCURRENT_PASSES = 4

_STRING_OR_FIELD = re.compile(r"'(?:[^']|'')*'|\b([^\W\d]\w*)\.([^\W\d]\w*)")
_FLIPPED_COMPARISONS = {"<": ">", "<=": ">=", ">": "<", ">=": "<="}


@dataclass(frozen=True)
class StoredPattern:
    """A compiled pattern with its key columns and user-defined stage `names`."""

    pattern: Pattern
    keys: tuple[str, ...]
    names: tuple[str, ...]


class PatternTable:
    """Compiles rows of `pattern_id`, `key_fields`, `within_ms` and `stages` against `events`.

    Each stage has a `name`, a `condition` (null matches any event) and `strict` (null means
    false). Invalid definitions are recorded in `patterns.invalid` with their error and don't raise.
    """

    def __init__(self, definitions: DataFrame, events: DataFrame, order: Sequence[str]):
        self._events, self._order = events, list(order)
        json_col = F.to_json(F.struct("key_fields", "within_ms", "stages"))
        self.patterns: RuleSet[StoredPattern] = RuleSet.of(
            definitions.select("pattern_id", json_col),
            lambda text: self._compile(json.loads(text)),
        )

    def attempts(self, events_of: Collection[Outcome] = tuple(Outcome)) -> DataFrame:
        """Return the `pattern_id`, `outcome` and `events` of all match attempts for valid patterns.

        Each pattern ignores events with a null in any of its key or order columns.
        `events` is null unless the outcome is in `events_of`. Building the event arrays costs more
        than matching, so include only the outcomes whose events are needed.
        """
        events_type = f"array<{self._events.schema.simpleString()}>"
        schema = f"pattern_id bigint, outcome string, events {events_type}"
        spark, results = self._events.sparkSession, []
        passes = [
            partial(copy_context().run, matcher.attempts)
            for matcher in self._sweeps(events_of)
        ]
        for start in range(0, len(passes), _MAX_CONCURRENT_PASSES):
            results += run_concurrently(
                spark, passes[start : start + _MAX_CONCURRENT_PASSES]
            )
        attempt_dfs = (
            df.withColumn("pattern", F.col("pattern").cast("long")) for df in results
        )
        return reduce(DataFrame.union, attempt_dfs, empty_dataframe(spark, schema))

    def _sweeps(self, events_of: Collection[Outcome]) -> Iterator[BatchMatcher]:
        patterns_by_keys = defaultdict(list)
        for pattern_id, stored in self.patterns.valid.items():
            patterns_by_keys[stored.keys].append((str(pattern_id), stored.pattern))
        for keys, named_patterns in patterns_by_keys.items():
            events = self._events.dropna(subset=[*keys, *self._order])
            for start in range(0, len(named_patterns), PATTERNS_PER_PASS):
                patterns = dict(named_patterns[start : start + PATTERNS_PER_PASS])
                yield BatchMatcher(events, patterns, keys, self._order, events_of)

    def _compile(self, definition: Mapping[str, Any]) -> StoredPattern:
        keys = set(definition.get("key_fields", []))
        if invalid_keys := keys - (set(self._events.columns) - set(self._order)):
            raise InvalidRule(
                f"events cannot be grouped by {min(map(str, invalid_keys))}"
            )
        within_ms = definition.get("within_ms")
        if within_ms is not None and not 0 <= within_ms <= MAX_EPOCH_MS:
            raise InvalidRule("the time bound is out of range")
        if not (stages := [stage or {} for stage in definition.get("stages", [])]):
            raise InvalidRule("there are no stages")
        names = [stage.get("name", "") for stage in stages]
        if len({name.lower() for name in names if name}) < len(names):
            raise InvalidRule("each stage needs a name of its own")

        compiled = (
            self._compile_stage(stage, names[: n + 1]) for n, stage in enumerate(stages)
        )
        bound = None if within_ms is None else within_ms * MILLISECOND
        return StoredPattern(
            Pattern(tuple(compiled), bound), tuple(sorted(keys)), tuple(names)
        )

    def _compile_stage(
        self, definition: Mapping[str, Any], names: Sequence[str]
    ) -> Stage:
        """Compile the last stage in `names`. Stages are renamed by index, so any name is safe."""
        depth = len(names) - 1
        columns = self._events.columns
        name = f"stage{depth}"
        strict = depth > 0 and definition.get("strict", False)
        if "condition" not in definition:
            return Stage(name, strict=strict)

        # Expose the fields of earlier stages as top-level columns to validate the condition.
        prior_cols = {
            f"stage{n}_{column}": (n, column)
            for n in range(depth)
            for column in columns
        }
        scope_df = self._events.withColumns(
            {alias: F.col(c) for alias, (_, c) in prior_cols.items()}
        )
        sql = ConditionLanguage(scope_df).compile(
            _flatten_field_references(definition["condition"], names)
        )
        predicates = _split_conjuncts(
            tokenize_sql(sql, {column.lower(): column for column in scope_df.columns})
        )
        where = _conjunction_sql(
            [
                pred
                for pred in predicates
                if prior_cols.keys().isdisjoint(_flatten_tokens(pred))
            ]
        )
        if not (
            given := [
                pred for pred in predicates if prior_cols.keys() & _flatten_tokens(pred)
            ]
        ):
            return Stage(name, where, strict=strict)

        def qualify_columns(flat_sql: str) -> str:
            refs = prior_cols | {column: (depth, column) for column in columns}
            fields = {
                alias.lower(): f"stage{n}.{column}"
                for alias, (n, column) in refs.items()
            }
            return sql_of(tokenize_sql(flat_sql, fields))

        numeric_cols = [
            f.name for f in self._events.schema if isinstance(f.dataType, NumericType)
        ]
        stage = Stage(name, where, qualify_columns(_conjunction_sql(given)), strict)
        if strict:
            given = [bound for pred in given for bound in _as_inequalities(pred)]
        if not all(
            solved := [_solve_inequality(pred, columns, numeric_cols) for pred in given]
        ):
            return stage
        comparisons = [
            replace(compare, limit=qualify_columns(compare.limit)) for compare in solved
        ]
        dependencies = [
            {
                prior_cols[alias][0]
                for alias in prior_cols.keys() & _flatten_tokens(pred)
            }
            for pred in given
        ]
        if all(len(depths) == 1 for depths in dependencies):
            source_stages = (f"stage{n}" for [n] in dependencies)
            stage = replace(stage, thresholds=tuple(zip(source_stages, comparisons)))
        return replace(stage, given=comparisons[0]) if len(comparisons) == 1 else stage


def _flatten_field_references(sql: str, names: Sequence[str]) -> str:
    prefixes = {name.lower(): f"stage{depth}_" for depth, name in enumerate(names)}
    prefixes[names[-1].lower()] = ""

    def rewrite_reference(match: re.Match) -> str:
        stage, column = match.groups()
        if stage and stage.lower() not in prefixes:
            raise InvalidRule(f"{stage} is not an earlier stage")
        return prefixes[stage.lower()] + column if stage else match.group()

    return _STRING_OR_FIELD.sub(rewrite_reference, sql)


def _split_conjuncts(condition: Tokens) -> list[Tokens]:
    if len(condition) == 1 and isinstance(condition[0], list):
        return _split_conjuncts(condition[0])
    parts = split_tokens(condition, lambda token: token.lower() in ("and", "or"))
    if {operator.lower() for [operator] in parts[1::2]} != {"and"}:
        return [condition]
    return [conjunct for part in parts[::2] for conjunct in _split_conjuncts(part)]


def _as_inequalities(condition: Tokens) -> list[Tokens]:
    """Rewrite an equality as two inequalities, leaving any other condition unchanged."""
    parts = split_tokens(condition, ends_operand)
    if len(parts) != 3 or parts[1] != ["="]:
        return [condition]
    return [[*parts[0], comparison, *parts[2]] for comparison in ("<=", ">=")]


def _solve_inequality(
    condition: Tokens, columns: Collection[str], numeric_cols: Collection[str]
) -> Compare | None:
    """Solve an inequality for the current event's column, or return None if unsupported.

    The event must be referenced exactly once, as an added or subtracted column in `numeric_cols`.
    """
    event_cols = [token for token in _flatten_tokens(condition) if token in columns]
    parts = split_tokens(condition, ends_operand)
    if (
        len(event_cols) != 1
        or event_cols[0] not in numeric_cols
        or len(parts) != 3
        or parts[1][0] not in _FLIPPED_COMPARISONS
    ):
        return None
    left, [comparison], right = parts
    if event_cols[0] in right:
        left, comparison, right = right, _FLIPPED_COMPARISONS[comparison], left
    if left == event_cols:
        return Compare(event_cols[0], comparison, sql_of(right))

    terms = [["+"], *split_tokens(left, lambda token: token in ("+", "-"))]
    has_unary_sign = any(not term or term[-1] == "*" for term in terms)
    if event_cols not in terms or has_unary_sign:
        return None
    offset = ["0BD" if [token] == event_cols else token for token in left]
    if terms[terms.index(event_cols) - 1] == ["+"]:
        return Compare(event_cols[0], comparison, sql_of([right, "-", offset]))
    return Compare(
        event_cols[0], _FLIPPED_COMPARISONS[comparison], sql_of([offset, "-", right])
    )


def _conjunction_sql(conditions: Sequence[Tokens]) -> str | None:
    return " AND ".join(sql_of([condition]) for condition in conditions) or None


def _flatten_tokens(tokens: Tokens) -> Iterator[str]:
    for token in tokens:
        yield from _flatten_tokens(token) if isinstance(token, list) else [token]
