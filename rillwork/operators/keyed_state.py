"""Apply a user-defined state update function to each key's records, in order.

Spark sorts the records and each task scans them, holding one state in memory at a time. Arbitrary
stateful logic is sequential, but the slices of a hot key still run in parallel: each starts from
a speculative state and is recomputed if the previous slice ends in a different one. Logic that
periodically resets its state recovers quickly from a wrong start, so two trials usually converge.
For long runs without a reset, the logic can provide a `Shortcut` to skip whole slices.
"""

import itertools
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass, replace
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructField, StructType

from rillwork.plans.scratch import materialize, materialize_as_table
from rillwork.plans.slicing import IS_HOT, SLICE
from rillwork.plans.timeline import Timeline

# After this many trials, speculation stops and a key's remaining slices run sequentially.
_PARALLEL_TRIALS = 5

# Slice summaries are computed only if the states have not converged after this many trials.
_SEQUENTIAL_TRIALS = 2

# Fewer, larger slices limit the number of trials when speculation does not help.
_SLICES_PER_TASK = 2


@dataclass(frozen=True)
class StateLogic:
    """A deterministic function `update(state, *inputs)` that returns `(state, output rows)`.

    States and rows are tuples matching `state_schema` and `output_schema`. Each key starts from
    `default`, and returning None as the state resets it to `default`. With `in_bulk`, each call
    receives a batch of consecutive records for one key, as one list per input column.
    """

    update: Callable[..., tuple[tuple | None, Iterable[tuple]]]
    inputs: Sequence[str]
    default: tuple
    state_schema: str
    output_schema: str
    in_bulk: bool = False
    shortcut: "Shortcut | None" = None

    def advance(
        self, state: tuple | None, *inputs: list
    ) -> tuple[tuple | None, Iterable[tuple]]:
        """Apply `update` to consecutive records, passed as one list per input column."""
        if self.in_bulk:
            return self.update(state or self.default, *inputs)
        outputs: list[tuple] = []
        for record in zip(*inputs):
            state, emitted = self.update(state or self.default, *record)
            outputs += emitted
        return state, outputs


class Shortcut(NamedTuple):
    """Fast-forwards the state over a range of records using a summary of them.

    `summary` folds the same inputs, independently of earlier records. `leap(state, summary)`
    returns the state after those records, or None if it cannot be determined.
    """

    summary: StateLogic
    leap: Callable[[tuple, tuple], tuple | None]


class FoldResult(NamedTuple):
    """The output rows and each key's final `state`, which is null if it was reset."""

    outputs: DataFrame
    states: DataFrame


def fold_by_key(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    logic: StateLogic,
    initial_states: DataFrame | None = None,
) -> FoldResult:
    """Fold each key's records with `logic`. `initial_states` takes a previous call's `states`."""
    input_df = rows.select(
        *keys, *order, F.struct(*logic.inputs).alias("_record"), _null_state(logic)
    )
    if initial_states is not None:
        input_df = input_df.unionByName(initial_states, allowMissingColumns=True)
    line = Timeline.of(input_df, keys, order, _SLICES_PER_TASK)

    results = materialize(_fold(line, logic, _resolve_slice_states(line, logic)))
    end_states = results.where("_output IS NULL")
    hot_states = (
        end_states.where(f"{SLICE} IS NOT NULL")
        .groupBy(*keys)
        .agg(F.max_by("state", SLICE))
    )
    return FoldResult(
        outputs=results.where("_output IS NOT NULL").select(*keys, "_output.*"),
        states=end_states.where(f"{SLICE} IS NULL")
        .select(*keys, "state")
        .union(hot_states),
    )


def _resolve_slice_states(line: Timeline, logic: StateLogic) -> dict[int, tuple | None]:
    """Compute the start state of each hot-key slice."""
    starts = {slice_id: None for slice_ids in line.hot_ranges for slice_id in slice_ids}
    if not starts:
        return starts
    hot_df = materialize_as_table(line.deliveries.where(IS_HOT), partition_by=SLICE)
    trial_logic = replace(logic, update=_suppress_output_and_errors(logic.update))
    last_slices = {slice_ids[-1] for slice_ids in line.hot_ranges}

    def fold_slices(
        slices_df: DataFrame, slice_logic: StateLogic, start_states: Mapping
    ) -> dict:
        folded = _fold(
            replace(line, deliveries=slices_df), slice_logic, start_states
        ).toArrow()
        return dict(
            zip(folded[SLICE].to_pylist(), _to_tuples(folded["state"].combine_chunks()))
        )

    def propagate_states(slice_ids: range) -> Iterator[int]:
        """Propagate each end state to the next slice, and yield slices whose end state is stale."""
        for slice_id in slice_ids[:-1]:
            state = starts[slice_id]
            end_state = ends[slice_id]
            if repr(state) != tried_starts[slice_id]:
                summary = summaries.get(slice_id)
                if shortcut_state := summary and logic.shortcut.leap(
                    state or logic.default, summary
                ):
                    end_state = shortcut_state
                else:
                    yield slice_id
            starts[slice_id + 1] = end_state

    def find_slices_to_rerun(trial: int) -> set[int]:
        limit = None if trial < _PARALLEL_TRIALS else 1
        return {
            n
            for slice_ids in line.hot_ranges
            for n in list(propagate_states(slice_ids))[:limit]
        }

    tried_starts, ends, summaries, pending = {}, {}, {}, set(starts) - last_slices
    for trial in itertools.count(1):
        if not pending:
            return starts
        pending_df = hot_df.where(f"{SLICE} IN ({', '.join(map(str, pending))})")
        # Compare by repr so that NaN equals itself. An empty slice keeps its start state.
        tried_starts |= {slice_id: repr(starts[slice_id]) for slice_id in pending}
        ends |= {n: starts[n] for n in pending} | fold_slices(
            pending_df, trial_logic, starts
        )
        pending = find_slices_to_rerun(trial)
        if pending and logic.shortcut and trial == _SEQUENTIAL_TRIALS:
            summary = logic.shortcut.summary
            summaries = fold_slices(
                hot_df.withColumn("state", _null_state(summary)), summary, {}
            )
            pending = find_slices_to_rerun(trial)


def _null_state(logic: StateLogic) -> Column:
    return F.lit(None).cast(StructType.fromDDL(logic.state_schema)).alias("state")


def _suppress_output_and_errors(update: Callable) -> Callable:
    """Wrap `update` to discard its output and suppress exceptions.

    An exception may be caused by a wrong speculative state. Real errors recur in the final pass.
    """

    def try_update(state: tuple, *inputs) -> tuple[tuple | None, Iterable[tuple]]:
        try:
            return update(state, *inputs)[0], ()
        except Exception:
            return None, ()

    return try_update


def _fold(
    line: Timeline, logic: StateLogic, starts: Mapping[int, tuple | None]
) -> DataFrame:
    """Return one row per emitted `_output`, plus one with the final `state` of each group."""
    group_columns = [*line.keys, SLICE]
    grouped_df = line.sorted_groups("_opens").select(
        *group_columns, "state", "_record", "_opens"
    )
    output_field = StructField("_output", StructType.fromDDL(logic.output_schema))
    schema = StructType(
        [*grouped_df.select(*group_columns, "state").schema, output_field]
    )
    result_type = pa.struct(to_arrow_schema(schema))

    def to_batch(results: list[tuple]) -> pa.RecordBatch:
        return pa.RecordBatch.from_struct_array(pa.array(results, result_type))

    def fold_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        group_key, state = None, None
        for batch in batches:
            first_rows = batch.filter(batch["_opens"])
            group_keys = _to_tuples(first_rows.select(group_columns).to_struct_array())
            # Rows that only hold a saved state have a null `_record`.
            inputs = [
                _to_python_values(column)
                for column in pc.drop_null(batch["_record"]).flatten()
            ]
            offsets = np.append(0, np.cumsum(batch["_record"].is_valid()))
            boundaries = [
                0,
                *offsets[np.flatnonzero(batch["_opens"])].tolist(),
                int(offsets[-1]),
            ]
            groups = [None, *zip(group_keys, _to_tuples(first_rows["state"]))]
            results = []
            for new_group, start, end in zip(groups, boundaries, boundaries[1:]):
                if new_group:
                    if group_key:
                        results.append((*group_key, state, None))
                    group_key, state = new_group[0], new_group[1] or starts.get(
                        new_group[0][-1]
                    )
                if start < end:
                    state, emitted = logic.advance(
                        state, *[values[start:end] for values in inputs]
                    )
                    results += [(*group_key, None, row) for row in emitted]
            yield to_batch(results)
        if group_key:
            yield to_batch([(*group_key, state, None)])

    return grouped_df.mapInArrow(fold_partition, schema)


def _to_tuples(structs: pa.StructArray) -> list[tuple | None]:
    non_null = iter(zip(*map(_to_python_values, pc.drop_null(structs).flatten())))
    return [
        next(non_null) if is_valid else None
        for is_valid in _to_python_values(structs.is_valid())
    ]


def _to_python_values(array: pa.Array) -> list:
    """Convert an Arrow array to a list, using the much faster NumPy path when it is lossless."""
    is_int_or_bool = pa.types.is_integer(array.type) or pa.types.is_boolean(array.type)
    if is_int_or_bool and not array.null_count:
        return array.to_numpy(zero_copy_only=False).tolist()
    return array.to_pylist()
