"""Matching patterns over each key's ordered events."""

from collections.abc import Callable, Collection, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rillwork.functions.expressions import quoted
from rillwork.functions.times import END_OF_TIME, Clock
from rillwork.operators.patterns.definition import Pattern
from rillwork.operators.patterns.paths import Outcome, event_at, verdict
from rillwork.operators.patterns.tracing import Tracer


class Matcher:
    """Runs one pattern, or several named ones independently, on the same events.

    Events are grouped by `keys` and ordered by `order`, which must identify an event within its
    key; copies count once. Time bounds are measured on the first order column.

    Results have the key columns, `pattern`, `outcome` and one struct per stage name, holding
    the event that the stage took, or null if the attempt did not get that far.
    """

    def __init__(
        self,
        patterns: Pattern | Mapping[str, Pattern],
        keys: Sequence[str],
        order: Sequence[str],
    ):
        self.patterns = (
            {"pattern": patterns} if isinstance(patterns, Pattern) else dict(patterns)
        )
        self.keys, self.order = list(keys), list(order)
        names = (name for pattern in self.patterns.values() for name in pattern.names)
        self.stage_names = list(dict.fromkeys(names))
        self.is_timed = any(
            pattern.bound is not None for pattern in self.patterns.values()
        )
        if not (self.patterns and self.order):
            raise ValueError(
                "a matcher needs at least one pattern and one order column"
            )
        if taken := set(self.stage_names) & {*keys, "pattern", "outcome"}:
            raise ValueError(
                f"these stage names are taken by other result columns: {taken}"
            )

    def matches(self, events: DataFrame) -> DataFrame:
        """Return the attempts that completed their pattern."""
        return Outcome.MATCHED.of(self.attempts(events))

    def timeouts(self, events: DataFrame) -> DataFrame:
        """Return the attempts that ran out of time, or were still waiting when the events ended."""
        return Outcome.TIMEOUT.of(self.attempts(events))

    def attempts(self, events: DataFrame) -> DataFrame:
        """Return every attempt on a complete table of events, with its outcome."""
        return self.advance(events, None, END_OF_TIME).drop("_path")

    def advance(
        self, events: DataFrame, waiting: DataFrame | None, now: int | None
    ) -> DataFrame:
        """Continue the attempts that `still_waiting` kept over later events, and start new ones.

        No event before the tick `now` is still to come, so attempts due by then time out.
        """
        clock = Clock.of(events, self.order[0]) if self.is_timed else None
        traced = self._trace(Tracer(events, self.keys, self.order, clock), waiting)

        stages = {name: self._stage_column(name) for name in self.stage_names}
        # As a generator's output, the verdict is not copied into every expression that reads it.
        ending = F.inline(
            F.array(self._by_pattern(lambda pattern: verdict(pattern, clock, now)))
        )
        judged = traced.withColumns(stages).select(*traced.columns, ending)
        valid_steps = F.expr(
            "if(size(_path) = valid, _path, slice(_path, 1, valid)) AS _path"
        )
        return judged.select(*self.keys, "pattern", "outcome", valid_steps).withColumns(
            stages
        )

    def still_waiting(self, attempts: DataFrame) -> DataFrame:
        """Reduce a result of `advance` to what its next call needs."""
        return Outcome.WAITING.of(attempts).select(*self.keys, "pattern", "_path")

    def deadline(self, clock: Clock) -> Column:
        """Return the tick at which an attempt runs out of time, or null if it has no bound."""

        def deadline_of(pattern: Pattern) -> Column:
            if pattern.bound is None:
                return F.lit(None).cast("bigint")
            return clock.ticks(quoted(pattern.names[0])) + clock.span(pattern.bound)

        return self._by_pattern(deadline_of)

    def list_events(self, matches: DataFrame) -> DataFrame:
        """Return one row per event of each match: `pattern`, `first_event`, `stage`, `event`."""
        first = self._by_pattern(lambda pattern: F.col(pattern.names[0]))
        listed = matches.withColumn("first_event", first).unpivot(
            [*self.keys, "pattern", "first_event"], self.stage_names, "stage", "event"
        )
        return listed.where("event IS NOT NULL")

    def _trace(self, tracer: Tracer, waiting: DataFrame | None) -> DataFrame:
        """Trace the patterns that can share one pass together, and each of the others alone."""

        def waiting_for(names: Collection[str]) -> DataFrame | None:
            return (
                None
                if waiting is None
                else waiting.where(F.col("pattern").isin(*names))
            )

        traced, sharing = [], {}
        for name, pattern in self.patterns.items():
            if any(stage.searches_by_context for stage in pattern.stages):
                traced.append(tracer.stage_by_stage(name, pattern, waiting_for([name])))
            else:
                sharing[name] = pattern
        if sharing:
            traced.append(tracer.in_one_pass(sharing, waiting_for(sharing)))
        return reduce(DataFrame.unionByName, traced)

    def _stage_column(self, name: str) -> Column:
        def event_of(pattern: Pattern) -> Column:
            return F.expr(
                event_at(pattern.names.index(name)) if name in pattern.names else "NULL"
            )

        return self._by_pattern(event_of)

    def _by_pattern(self, build: Callable[[Pattern], Column]) -> Column:
        """Choose, for each row, the expression built for its pattern."""
        built = {name: build(pattern) for name, pattern in self.patterns.items()}
        if len(built) == 1:
            return next(iter(built.values()))
        return F.coalesce(
            *[F.when(F.col("pattern") == name, built[name]) for name in built]
        )
