"""Expressions for building match paths and evaluating their outcomes.

A match attempt is a row whose `_path` array has one step per stage reached. Each step holds the
selected `event` and a `fits` flag for whether it satisfies the stage's `where` condition.
"""

from enum import StrEnum

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rillwork.functions.numbers import MAX_LONG
from rillwork.functions.times import END_OF_TIME, Clock
from rillwork.operators.patterns.definition import Pattern

FIRST_EVENT = "_path[0].event"


class Outcome(StrEnum):
    """The status of a match attempt."""

    MATCHED = "matched"
    TIMEOUT = "timeout"
    BROKEN = "broken"
    WAITING = "waiting"

    def of(self, attempts: DataFrame) -> DataFrame:
        """Filter to the attempts with this outcome."""
        return attempts.where(f"outcome = '{self}'")


def single_step_path(event: Column, is_match: Column | bool = True) -> Column:
    """Build a path containing a single step."""
    return F.array(F.struct(event.alias("event"), F.lit(is_match).alias("fits")))


def concat_paths(path: Column, suffix: Column) -> Column:
    """Append the steps in `suffix` to a path, treating a null suffix as empty."""
    return F.coalesce(F.concat(path, suffix), path)


def event_at(depth: int) -> str:
    """Return SQL for the event of the stage at `depth`, which is null past the end of the path."""
    return f"get(_path, {depth}).event"


def stage_columns(pattern: Pattern, depth: int | None = None) -> dict[str, Column]:
    """Map stage names to event columns, for all stages or only those before `depth`."""
    return {name: F.expr(event_at(n)) for n, name in enumerate(pattern.names[:depth])}


def is_timed_out(pattern: Pattern, clock: Clock, ticks: Column) -> Column:
    """Check whether `ticks` has reached the attempt's deadline. False for a null time or bound."""
    elapsed = F.coalesce(
        F.try_subtract(ticks, clock.ticks(FIRST_EVENT)), F.lit(MAX_LONG)
    )
    return F.coalesce(
        ticks.isNotNull() & (elapsed >= clock.span(pattern.bound)), F.lit(False)
    )


def verdict(pattern: Pattern, clock: Clock | None, watermark: int | None) -> Column:
    """Return a path's `outcome` and number of `valid` steps as of `watermark` (in ticks).

    The first stage that timed out, is missing or fails its condition determines the outcome.
    The row must include its `stage_columns`, and a pattern with a time bound requires a clock.
    """

    def build_result(outcome: Outcome, valid_steps: int) -> Column:
        return F.expr(f"struct('{outcome}' AS outcome, {valid_steps} AS valid)")

    cases = []
    incomplete = Outcome.TIMEOUT if watermark == END_OF_TIME else Outcome.WAITING
    for depth, stage in enumerate(pattern.stages[1:], start=1):
        if pattern.bound is not None:
            # A stage with no event yet can only match one at or after the watermark.
            earliest = F.coalesce(clock.ticks(event_at(depth)), F.lit(watermark))
            timed_out = is_timed_out(pattern, clock, earliest)
            cases.append(F.when(timed_out, build_result(Outcome.TIMEOUT, depth)))
        cases.append(
            F.when(F.expr(f"size(_path) = {depth}"), build_result(incomplete, depth))
        )
        if stage.strict:
            is_match = F.expr(f"get(_path, {depth}).fits") & stage.fits_context()
            cases.append(
                F.when(~is_match.eqNullSafe(True), build_result(Outcome.BROKEN, depth))
            )
    return F.coalesce(*cases, build_result(Outcome.MATCHED, len(pattern.stages)))
