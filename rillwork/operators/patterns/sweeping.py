"""Batch matching of many patterns with a single sort, regardless of their number of stages.

Nearly all attempts end near their start, so each task resolves them within its current chunk of
sorted events. The few that cross a chunk boundary go to a `Matcher` along with their candidate
events. An attempt has the same outcome on any subset of the events that includes those it selects.
"""

import operator
from collections.abc import Collection, Iterator, Mapping, Sequence
from contextvars import copy_context
from dataclasses import dataclass, replace
from functools import partial, reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DataType,
    DateType,
    DecimalType,
    IntegralType,
    StringType,
    TimestampNTZType,
    TimestampType,
)

from rillwork.functions.expressions import Expression, as_column, quoted
from rillwork.functions.times import END_OF_TIME, Clock
from rillwork.operators.patterns.definition import Compare, Pattern, Stage
from rillwork.operators.patterns.matcher import Matcher
from rillwork.operators.patterns.paths import Outcome, single_step_path
from rillwork.operators.patterns.stretches import (
    ScanPattern,
    Step,
    SortedChunk,
    Threshold,
    without_copies,
)
from rillwork.plans.concurrency import run_concurrently
from rillwork.plans.scratch import materialize_as_table
from rillwork.plans.slicing import IS_HOT, SLICE
from rillwork.plans.timeline import Timeline
from rillwork.session import int_setting

# Number of sorted events a task holds at a time, regardless of how many each key has.
CHUNK_ROWS_SETTING = "spark.rillwork.patterns.stretchRows"
DEFAULT_CHUNK_ROWS = 2**17

# Every slice boundary leaves unfinished attempts, so use larger slices here than elsewhere.
_SLICES_PER_TASK = 4

_EXACT_TYPES = (IntegralType, DecimalType, DateType, TimestampType, TimestampNTZType)


@dataclass(frozen=True)
class BatchMatcher:
    """Matches patterns against a complete table of events with no nulls in the `order` columns.

    Time bounds must be fixed durations, and a stage name must have the same index in every pattern
    that uses it. An attempt's events are null unless its outcome is in `events_of`.
    """

    events: DataFrame
    patterns: Mapping[str, Pattern]
    keys: Sequence[str]
    order: Sequence[str]
    events_of: Collection[Outcome] = tuple(Outcome)

    def attempts(self) -> DataFrame:
        """Return the `pattern`, `outcome` and `events` of every attempt."""
        pairwise = {
            name: p for name, p in self.patterns.items() if _needs_pairwise_search(p)
        }
        scannable = {
            name: p for name, p in self.patterns.items() if name not in pairwise
        }
        result_dfs = [self._matched(pairwise, self.events, None)] if pairwise else []
        if scannable:
            scan_df = _with_strict_conditions(self._follow(scannable), scannable)
            scan_df = materialize_as_table(
                _keep_events_for_outcomes(scan_df, [*self.events_of, Outcome.WAITING])
            )
            finished_df = scan_df.where(f"outcome <> '{Outcome.WAITING}'")
            exploded_df = finished_df.withColumn(
                "times", F.expr("explode(array_repeat(1, times))")
            )
            result_dfs.append(exploded_df.drop("times"))
            result_dfs += self._finish(
                materialize_as_table(Outcome.WAITING.of(scan_df))
            )
        return _keep_events_for_outcomes(
            reduce(DataFrame.union, result_dfs), self.events_of
        )

    def _follow(self, patterns: Mapping[str, Pattern]) -> DataFrame:
        """Sort the events, evaluate the conditions, and match the patterns chunk by chunk."""
        has_time_bound = any(pattern.bound is not None for pattern in patterns.values())
        clock = Clock.of(self.events, self.order[0]) if has_time_bound else None
        scan_patterns = []
        columns = {"_ticks": clock.ticks()} if clock else {}
        names_by_sql = {}

        def add_input(expression: Expression) -> str:
            name = f"_input{len(columns)}"
            if isinstance(expression, str):
                name = names_by_sql.setdefault(expression, name)
            columns[name] = as_column(expression)
            return name

        def get_operands(
            stage: Stage, source: Stage, compare: Compare
        ) -> list[Expression]:
            if str(compare.limit).strip("() ") == f"{source.name}.{compare.column}":
                return [quoted(compare.column)] * 2
            value = F.when(stage.fits(), F.col(compare.column))
            limit = F.when(source.fits(), as_column(compare.limit))
            # Putting both operands in one array coerces them to their common comparison type.
            return [F.array(value, limit)[i] for i in range(2)]

        def build_step(pattern: Pattern, depth: int) -> Step:
            stage, thresholds = pattern.stages[depth], []
            for source, compare in stage.thresholds:
                src_idx = pattern.names.index(source)
                value, limit = map(
                    add_input, get_operands(stage, pattern.stages[src_idx], compare)
                )
                thresholds.append(Threshold(value, compare.comparison, limit, src_idx))
            condition_col = add_input("true" if stage.where is None else stage.where)
            return Step(condition_col, stage.strict, tuple(thresholds))

        events_of = {}
        for name, pattern in patterns.items():
            steps = tuple(
                build_step(pattern, depth) for depth in range(len(pattern.stages))
            )
            span = None if pattern.bound is None else pattern.bound // clock.tick
            scan_patterns.append(ScanPattern(name, steps, span))
            has_deferred_check = any(map(_needs_deferred_check, pattern.stages))
            events_of[name] = tuple(Outcome if has_deferred_check else self.events_of)

        stages = [stage for pattern in patterns.values() for stage in pattern.stages]
        relevant_df = self.events.where(
            reduce(operator.or_, (s.considers() for s in stages))
        )
        timeline = Timeline.of(relevant_df, self.keys, self.order, _SLICES_PER_TASK)
        fields = {name: add_input(quoted(name)) for name in self.events.columns}
        types = [
            field.dataType
            for field in self.events.select(*self.keys, *self.order).schema
        ]
        if all(map(_has_arrow_compatible_equality, types)):
            # Comparing adjacent rows in the task is much faster than using window functions.
            groups = [add_input(quoted(name)) for name in (*self.keys, SLICE)]
            order = [add_input(quoted(name)) for name in self.order]
            df, deduplicate = timeline.sorted_deliveries(), partial(
                without_copies, groups, order
            )
        else:
            df, deduplicate = timeline.sorted_groups("_opens_group"), iter
            columns["_opens_group"] = F.col("_opens_group")
        event = F.struct(*map(quoted, self.events.columns))
        schema_df = df.select(F.array(event).alias("events"))
        schema_df = schema_df.selectExpr(
            "'' AS pattern", "'' AS outcome", "events", "1 AS times"
        )
        # Alias the event under every stage name, so each row computes the limits it would set.
        df = df.withColumns({stage.name: event for stage in stages})
        columns["_sliced"] = F.expr(IS_HOT)
        df = df.select(*(columns[name].alias(name) for name in columns))
        chunk_size = max(
            int_setting(df.sparkSession, CHUNK_ROWS_SETTING, DEFAULT_CHUNK_ROWS), 1
        )

        def match_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for chunk in _iter_chunks(deduplicate(batches), fields, chunk_size):
                yield from filter(len, chunk.follow(scan_patterns, events_of))

        return df.mapInArrow(match_partition, schema_df.schema.toNullable())

    def _finish(self, unfinished_df: DataFrame) -> list[DataFrame]:
        """Replay the waiting attempts from their first events without starting new attempts."""
        first = F.col("events")[0]
        events_df = unfinished_df.where("pattern IS NULL").select(F.inline("events"))
        waiting_df = unfinished_df.where("pattern IS NOT NULL").select(
            *[first[key].alias(key) for key in self.keys],
            "pattern",
            single_step_path(first).alias("_path"),
        )
        separate_passes, shared_pass = [], {}
        for [name] in sorted(waiting_df.select("pattern").distinct().collect()):
            start, *rest = self.patterns[name].stages
            resumed = replace(
                self.patterns[name], stages=(replace(start, where="false"), *rest)
            )
            if any(stage.searches_by_context for stage in rest):
                separate_passes.append({name: resumed})
            else:
                shared_pass[name] = resumed
        jobs = [
            partial(copy_context().run, self._matched, patterns, events_df, waiting_df)
            for patterns in filter(None, [*separate_passes, shared_pass])
        ]
        return run_concurrently(events_df.sparkSession, jobs)

    def _matched(
        self,
        patterns: Mapping[str, Pattern],
        events: DataFrame,
        waiting: DataFrame | None,
    ) -> DataFrame:
        matcher = Matcher(patterns, self.keys, self.order)
        matched = F.array_compact(F.array(*matcher.stage_names)).alias("events")
        return matcher.advance(events, waiting, END_OF_TIME).select(
            "pattern", "outcome", matched
        )


def _needs_pairwise_search(pattern: Pattern) -> bool:
    """Return whether Spark must compare pairs of events to find the match for any stage."""
    return any(
        stage.searches_by_context and not stage.thresholds for stage in pattern.stages
    )


def _needs_deferred_check(stage: Stage) -> bool:
    """Return whether Spark must validate a strict stage's event after the scan has selected it."""
    return stage.strict and stage.given is not None and not stage.thresholds


def _has_arrow_compatible_equality(data_type: DataType) -> bool:
    """Return whether Arrow and Spark equality agree. NaN, collations and nested values differ."""
    return isinstance(data_type, _EXACT_TYPES) or data_type == StringType()


def _iter_chunks(
    batches: Iterator[pa.RecordBatch], fields: Mapping[str, str], size: int
) -> Iterator[SortedChunk]:
    buffer, row_count = [], 0
    for batch in batches:
        buffer.append(batch)
        row_count += batch.num_rows
        while row_count > size:
            rows = pa.concat_batches(buffer)
            yield SortedChunk(rows[:size], fields, more_to_come=True)
            buffer = [rows[size:]]
            row_count = row_count - size
    if row_count:
        yield SortedChunk(pa.concat_batches(buffer), fields, more_to_come=False)


def _keep_events_for_outcomes(
    attempts: DataFrame, outcomes: Collection[Outcome]
) -> DataFrame:
    """Set `events` to null for attempts whose outcome is not in `outcomes`."""
    keep_events = F.col("outcome").isin([outcome.value for outcome in outcomes])
    return attempts.withColumn("events", F.when(keep_events, F.col("events")))


def _with_strict_conditions(
    followed: DataFrame, patterns: Mapping[str, Pattern]
) -> DataFrame:
    """Truncate attempts at the first strict stage that fails its deferred check, as broken."""
    stage_cols, pattern_failures = {}, []
    for name, pattern in patterns.items():
        stage_cols |= {
            stage: F.get("events", depth) for depth, stage in enumerate(pattern.names)
        }
        failed_depths = [
            F.when(
                (F.size("events") > depth) & ~stage.fits_context().eqNullSafe(True),
                depth,
            )
            for depth, stage in enumerate(pattern.stages)
            if _needs_deferred_check(stage)
        ]
        if failed_depths:
            pattern_failures.append(
                F.when(F.col("pattern") == name, F.coalesce(*failed_depths))
            )
    if not pattern_failures:
        return followed
    df = followed.withColumns(stage_cols).withColumn(
        "_refused", F.coalesce(*pattern_failures)
    )
    return df.selectExpr(
        "pattern",
        f"if(_refused IS NULL, outcome, '{Outcome.BROKEN}') AS outcome",
        "if(_refused IS NULL, events, slice(events, 1, _refused)) AS events",
        "times",
    )
