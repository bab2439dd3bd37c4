"""Pattern matching that persists partial matches across micro-batches."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rillwork.operators.patterns import Matcher
from rillwork.operators.patterns.paths import FIRST_EVENT
from rillwork.plans.joins import anti_join
from rillwork.plans.scratch import materialize
from rillwork.streaming.ordering import WatermarkedBatch
from rillwork.streaming.state import State

PARTIAL_MATCHES = "partial_matches"

_IS_WAITING = "_path IS NOT NULL"


def match_micro_batch(
    batch: WatermarkedBatch,
    state: State,
    matcher: Matcher,
    revise: Callable[[DataFrame], DataFrame] | None = None,
) -> DataFrame:
    """Advance match attempts over a batch that follows all earlier batches in the matcher's order.

    Returns the attempts processed in this batch; each is resolved in exactly one batch. State holds
    only partial matches, not the intervening events, and time-bounded matches expire with the
    watermark. `revise` can cancel partial matches by key before they are advanced.
    """
    # Partial matches without a time bound accumulate, but change only when their key has a new event.
    update_by_key = bool(matcher.keys) and not (
        matcher.is_timed or revise or state.input_ended
    )
    pending_df = state.read(
        PARTIAL_MATCHES, batch.rows.select(*matcher.keys) if update_by_key else None
    )
    if pending_df is not None:
        pending_df = pending_df.where(_IS_WAITING).drop("_start")
        pending_df = revise(pending_df) if revise else pending_df

    attempts_df = materialize(matcher.advance(batch.rows, pending_df, batch.watermark))
    if update_by_key:
        _save_partial_matches(
            state, matcher, pending_df, matcher.still_waiting(attempts_df)
        )
    elif not state.input_ended:
        state.replace(PARTIAL_MATCHES, matcher.still_waiting(attempts_df))
    return attempts_df.drop("_path")


def _save_partial_matches(
    state: State, matcher: Matcher, previous_df: DataFrame | None, current_df: DataFrame
) -> None:
    """Upsert the current partial matches, and tombstone resolved ones with a null path."""
    key_cols = [*matcher.keys, "pattern", "_start"]
    start_position = F.struct(
        *[F.expr(FIRST_EVENT)[name].alias(name) for name in matcher.order]
    )
    updates_df = current_df.withColumn("_start", start_position)
    if previous_df is not None:
        resolved_df = anti_join(
            previous_df.withColumn("_start", start_position).drop("_path"),
            updates_df,
            key_cols,
        )
        updates_df = updates_df.unionByName(resolved_df, allowMissingColumns=True)
    state.upsert(PARTIAL_MATCHES, updates_df, key_cols, retain=F.expr(_IS_WAITING))
