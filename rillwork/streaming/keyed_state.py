"""User-defined stateful processing on a keyed stream."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rillwork.operators.keyed_state import StateLogic, fold_by_key
from rillwork.streaming.state import State


def fold_micro_batch(
    df: DataFrame,
    state: State,
    keys: Sequence[str],
    order_cols: Sequence[str],
    logic: StateLogic,
) -> DataFrame:
    """Apply `logic` to a micro-batch, resuming each key from its saved state."""
    result = fold_by_key(
        df, keys, order_cols, logic, state.read("keyed_state", matching=df)
    )
    state.upsert("keyed_state", result.states, keys, retain=F.col("state").isNotNull())
    return result.outputs
