"""Event selection for each stage of each match attempt."""

import operator
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rillwork.functions.expressions import as_column, quoted
from rillwork.functions.times import Clock
from rillwork.operators.patterns import paths
from rillwork.operators.patterns.definition import Compare, Pattern
from rillwork.operators.search import ForwardSearch
from rillwork.plans.scratch import materialize_as_table
from rillwork.plans.timeline import Timeline


@dataclass(frozen=True)
class Tracer:
    """Builds each attempt's event path. Attempts have the key columns, `pattern` and `_path`.

    Both public methods start an attempt at every event that matches the first stage, and resume
    the `waiting` attempts, which started before all of the events.
    """

    events: DataFrame
    keys: Sequence[str]
    order: Sequence[str]
    clock: Clock | None

    def in_one_pass(
        self, patterns: Mapping[str, Pattern], waiting: DataFrame | None
    ) -> DataFrame:
        """Trace patterns whose stages select events independently of earlier matches.

        The path suffix from an event is then the same for every attempt that reaches it. Suffixes
        are computed backwards from the last stage, with a single sort for all patterns.
        """
        names = list(patterns)
        timeline = self._timeline(patterns, waiting)
        is_event = F.lit(True) if waiting is None else F.expr("_pattern IS NULL")

        def suffix_col(name: str, depth: int) -> str:
            """Return the name of the column holding the steps after a row, from `depth` onward."""
            return f"_ahead{names.index(name)}_{depth}"

        def build_path(name: str, depth: int) -> Column:
            stage, *rest = patterns[name].stages[depth:]
            is_match = stage.fits() if stage.strict else True
            step = paths.single_step_path(F.struct(*self.events.columns), is_match)
            path = (
                paths.concat_paths(step, F.col(suffix_col(name, depth + 1)))
                if rest
                else step
            )
            return F.when(is_event & stage.considers(), path)

        def build_attempt(name: str) -> Column:
            path = build_path(name, 0)
            depths = range(1, len(patterns[name].stages))
            if waiting is not None and depths:
                cases = " ".join(
                    f"WHEN {depth} THEN {suffix_col(name, depth)}" for depth in depths
                )
                resumed = paths.concat_paths(
                    F.col("_path"), F.expr(f"CASE size(_path) {cases} END")
                )
                path = path.when(F.col("_pattern") == name, resumed)
            return F.struct(F.lit(name).alias("pattern"), path.alias("_path"))

        for depth in reversed(
            range(1, max(len(pattern.stages) for pattern in patterns.values()))
        ):
            active = [name for name in names if depth < len(patterns[name].stages)]
            timeline = timeline.following(
                **{suffix_col(n, depth): build_path(n, depth) for n in active}
            )
        is_start = reduce(
            operator.or_, (pattern.stages[0].fits() for pattern in patterns.values())
        )
        starts_df = timeline.rows.where(is_start | ~is_event)
        attempts = F.inline(F.array(*map(build_attempt, names)))
        return starts_df.select(*self.keys, attempts).where("_path IS NOT NULL")

    def stage_by_stage(
        self, name: str, pattern: Pattern, waiting: DataFrame | None
    ) -> DataFrame:
        """Trace any pattern, running one search per stage for the attempts that reached it."""
        starts_df = self.events.where(pattern.stages[0].fits())
        active_df = starts_df.select(
            *self.keys, paths.single_step_path(F.struct("*")).alias("_path")
        )
        stopped_dfs = []
        for depth in range(1, len(pattern.stages)):
            if depth > 1:
                active_df, stopped_df = self._split_by_progress(
                    active_df, pattern, depth
                )
                stopped_dfs.append(stopped_df)
            if waiting is not None:
                resumed_df = waiting.where(f"size(_path) = {depth}").drop("pattern")
                active_df = active_df.unionByName(resumed_df)
            active_df = self._take_stage(active_df, pattern, depth)
        return reduce(DataFrame.unionByName, stopped_dfs, active_df).withColumn(
            "pattern", F.lit(name)
        )

    def _timeline(
        self, patterns: Mapping[str, Pattern], waiting: DataFrame | None
    ) -> Timeline:
        """Build a timeline of candidate events, placing each waiting attempt at its first event."""
        stages = (stage for pattern in patterns.values() for stage in pattern.stages)
        relevant_df = self.events.where(
            reduce(operator.or_, (s.considers() for s in stages))
        )
        if waiting is None:
            return Timeline.of(relevant_df, self.keys, self.order)
        start = [F.expr(paths.FIRST_EVENT)[name].alias(name) for name in self.order]
        resumed_df = waiting.select(
            *self.keys, *start, F.col("pattern").alias("_pattern"), "_path"
        )
        combined_df = relevant_df.unionByName(resumed_df, allowMissingColumns=True)
        return Timeline.of(combined_df, self.keys, [*self.order, "_pattern"])

    def _split_by_progress(
        self, attempts: DataFrame, pattern: Pattern, depth: int
    ) -> tuple[DataFrame, DataFrame]:
        """Split attempts into those with `depth` valid steps and those with fewer."""
        is_active = paths.verdict(pattern, self.clock, None)["valid"] == depth
        df = attempts.withColumns(paths.stage_columns(pattern))
        df = materialize_as_table(
            df.select(*attempts.columns, is_active.alias("_goes_on"))
        )
        active_df = df.where("_goes_on")
        stopped_df = df.where("NOT _goes_on")
        return active_df.drop("_goes_on"), stopped_df.drop("_goes_on")

    def _take_stage(
        self, attempts: DataFrame, pattern: Pattern, depth: int
    ) -> DataFrame:
        """Extend each path with the event selected by the stage at `depth`, if there is one."""
        stage = pattern.stages[depth]
        context = attempts.withColumns(paths.stage_columns(pattern, depth))
        candidates = self.events.where(stage.considers())

        def search(probes: DataFrame, events: DataFrame) -> ForwardSearch:
            after = paths.event_at(depth - 1)
            origin = paths.FIRST_EVENT
            return ForwardSearch(
                probes, events, self.keys, self.order, after, origin, stage.name
            )

        stage_event = F.col(stage.name)
        step = paths.single_step_path(stage_event)
        if not stage.searches_by_context:
            result = search(
                attempts, candidates.withColumn("_fits", stage.fits())
            ).first()
            step = paths.single_step_path(
                stage_event.dropFields("_fits"), stage_event["_fits"]
            )
        elif isinstance(stage.given, Compare):
            limit = as_column(stage.given.limit).alias("_limit")
            result = search(
                context.select(*attempts.columns, limit), candidates
            ).first_beyond(
                F.col(stage.given.column), stage.given.comparison, F.col("_limit")
            )
        else:
            in_window = F.lit(True)
            if pattern.bound is not None:
                ticks = self.clock.ticks(quoted(stage.name))
                in_window = ~paths.is_timed_out(pattern, self.clock, ticks)
            result = search(context, candidates).first_satisfying(
                stage.fits_context(), in_window
            )
        path = paths.concat_paths(F.col("_path"), F.when(stage_event.isNotNull(), step))
        return result.select(*self.keys, path.alias("_path"))
