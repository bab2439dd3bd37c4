"""Pattern definitions: named stages, their conditions and a time bound."""

from collections.abc import Mapping
from dataclasses import dataclass, replace
from typing import Any

from pyspark.sql import Column
from pyspark.sql import functions as F

from rillwork.functions.expressions import Expression, as_column
from rillwork.functions.times import MILLISECOND, Duration
from rillwork.operators.search import COMPARISONS


@dataclass(frozen=True, eq=False)
class Compare:
    """Compares an event column with a threshold computed from earlier stages.

    Prefer `Compare("price", "<", "sell.price")` to the equivalent SQL string: the matching event
    is found in logarithmic time, without scanning the events in between.
    """

    column: str
    comparison: str
    limit: Expression

    def __post_init__(self):
        if self.comparison not in COMPARISONS:
            raise ValueError(f"the comparison must be one of {', '.join(COMPARISONS)}")


@dataclass(frozen=True, eq=False)
class Stage:
    """A pattern stage, which matches a single event.

    `where` references the event's own columns. `given` references this stage and earlier ones,
    each as a struct named after the stage. An omitted condition matches every event, and a
    condition that evaluates to null does not match.

    `thresholds` optionally expresses all of `given` as `(stage name, comparison)` pairs, where
    each comparison's limit references only the named earlier stage.
    """

    name: str
    where: Expression | None = None
    given: Expression | Compare | None = None
    strict: bool = False
    thresholds: tuple[tuple[str, Compare], ...] = ()

    @property
    def searches_by_context(self) -> bool:
        """Whether the event this stage selects depends on values from earlier stages."""
        return self.given is not None and not self.strict

    def fits(self) -> Column:
        """Return the `where` predicate on the event's own columns."""
        return F.lit(True) if self.where is None else as_column(self.where)

    def considers(self) -> Column:
        """Return the filter for candidate events. Every event is a candidate for a strict stage."""
        return F.lit(True) if self.strict else self.fits()

    def fits_context(self) -> Column:
        """Return the `given` predicate, which checks the event against earlier stages."""
        if isinstance(self.given, Compare):
            value = F.col(self.name)[self.given.column]
            return COMPARISONS[self.given.comparison](
                value, as_column(self.given.limit)
            )
        return F.lit(True) if self.given is None else as_column(self.given)


@dataclass(frozen=True, eq=False)
class Pattern:
    """A sequence of stages. Each event that matches the first stage starts a new match attempt.

    Attempts never backtrack to try another event for a stage, and they may share events.
    """

    stages: tuple[Stage, ...]
    bound: Duration | None = None

    def __post_init__(self):
        if not self.stages or self.stages[0].strict or self.stages[0].given is not None:
            raise ValueError(
                "a pattern begins with a stage that depends on no earlier one"
            )
        if len(set(self.names)) < len(self.names):
            raise ValueError(f"stage names must differ: {', '.join(self.names)}")

    @classmethod
    def begin(cls, name: str, where: Expression | None = None) -> "Pattern":
        """Start a pattern with its first stage."""
        return cls((Stage(name, where),))

    @classmethod
    def from_spec(cls, spec: Mapping[str, Any]) -> "Pattern":
        """Build a pattern from a mapping (e.g. parsed JSON) of `stages` and optional `within_ms`.

        Each stage has the fields of `Stage`, with a `Compare` as `[column, comparison, limit]`.
        """
        stages = [Stage(**fields) for fields in spec["stages"]]
        parsed_stages = [
            (
                replace(stage, given=Compare(*stage.given))
                if isinstance(stage.given, list)
                else stage
            )
            for stage in stages
        ]
        bound = spec.get("within_ms")
        return cls(
            tuple(parsed_stages),
            bound * MILLISECOND if isinstance(bound, int) else bound,
        )

    def next(
        self,
        name: str,
        where: Expression | None = None,
        given: Expression | Compare | None = None,
    ) -> "Pattern":
        """Add a stage with strict contiguity: the next event must match, or the attempt fails."""
        return replace(
            self, stages=(*self.stages, Stage(name, where, given, strict=True))
        )

    def followed_by(
        self,
        name: str,
        where: Expression | None = None,
        given: Expression | Compare | None = None,
    ) -> "Pattern":
        """Add a stage with relaxed contiguity: it skips events until the first one that matches."""
        return replace(self, stages=(*self.stages, Stage(name, where, given)))

    def then(self, other: "Pattern", strict: bool = False) -> "Pattern":
        """Append another pattern's stages, with relaxed or strict contiguity between the two."""
        if self.bound is not None or other.bound is not None:
            raise ValueError(
                "set the time bound after composing, since it covers all stages"
            )
        first, *rest = other.stages
        return Pattern((*self.stages, replace(first, strict=strict), *rest))

    def within(self, bound: Duration) -> "Pattern":
        """Require the last event to occur less than `bound` after the first.

        If `bound` is an expression, it is in milliseconds and may reference the first stage.
        """
        return replace(self, bound=bound)

    @property
    def names(self) -> list[str]:
        """The names of the stages, in order."""
        return [stage.name for stage in self.stages]
