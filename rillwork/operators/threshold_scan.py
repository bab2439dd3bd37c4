"""Executor-side threshold search: find the first later value past each probe's threshold."""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

_MIN_CHUNK_ROWS = 2**16
_NO_MATCH_SENTINEL = np.iinfo(np.int64).max


def first_below(
    values: np.ndarray, start_indices: np.ndarray, thresholds: np.ndarray
) -> np.ndarray:
    """Find the first index at or after each start index whose value is below its threshold.

    Values and thresholds must be non-negative. A result of `len(values)` means no match. Each
    search takes O(log n) steps in a min segment tree.
    """
    height = len(values).bit_length()
    num_leaves = 2**height
    tree = np.full(2 * num_leaves, -1, np.int64)
    tree[num_leaves : num_leaves + len(values)] = values
    for level in reversed(range(height)):
        children = tree[2 ** (level + 1) : 2 ** (level + 2)]
        tree[2**level : 2 ** (level + 1)] = np.minimum(children[::2], children[1::2])

    nodes = start_indices.astype(np.int64) + num_leaves
    for _ in range(height + 1):
        right = nodes + 1
        nodes = np.where(tree[nodes] < thresholds, nodes, right // (right & -right))
    for _ in range(height):
        nodes = np.where(nodes < num_leaves, 2 * nodes, nodes)
        nodes += tree[nodes] >= thresholds
    return nodes - num_leaves


@dataclass(frozen=True)
class ThresholdScan:
    """Matches probes within sorted groups and tags the rest with the slice holding their match.

    Only candidates that could match such a cross-slice probe are emitted: those that set a new
    running max (or min) in their slice, based on the current chunk alone.

    `slice_extremes` holds each slice's max value (min unless `upward`), and `last_slices` holds
    the last slice of the same key. Both are indexed by slice ID.
    """

    upward: bool
    inclusive: bool
    slice_extremes: pa.ChunkedArray | None = None
    last_slices: Sequence[int] = ()

    def __call__(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffer, num_rows, num_pending = [], 0, 0
        for batch in batches:
            buffer.append(batch)
            num_rows += batch.num_rows
            # Grow the chunk with the number of pending probes to keep rescanning cost linear.
            if num_rows >= max(_MIN_CHUNK_ROWS, 2 * num_pending):
                output, pending = self._answer(
                    pa.Table.from_batches(buffer), more_to_come=True
                )
                yield from output.to_batches()
                buffer = pending.to_batches()
                num_rows = pending.num_rows
                num_pending = pending.num_rows
        if num_rows:
            output, _ = self._answer(pa.Table.from_batches(buffer), more_to_come=False)
            yield from output.to_batches()

    def _answer(self, chunk: pa.Table, more_to_come: bool) -> tuple[pa.Table, pa.Table]:
        """Return output rows and the pending probes whose group may continue in the next chunk."""
        group_ids = np.append(np.cumsum(chunk["_opens_group"].to_numpy()), -1)
        is_probe = chunk["_probe"].is_valid().to_numpy()
        probe_idx = np.flatnonzero(is_probe)
        values, thresholds = self.ranks(chunk["_value"])
        match_idx = first_below(
            np.where(is_probe, _NO_MATCH_SENTINEL, values),
            probe_idx + 1,
            thresholds[probe_idx],
        )
        is_matched = group_ids[match_idx] == group_ids[probe_idx]
        is_pending = (
            ~is_matched & (group_ids[probe_idx] == group_ids[-2]) & more_to_come
        )

        output_probes = chunk.take(probe_idx[~is_pending])
        is_unmatched = ~is_matched[~is_pending]
        result_columns = {
            **dict(zip(output_probes.column_names, output_probes.columns)),
            "_event": chunk["_event"].take(
                pa.array(match_idx[~is_pending], mask=is_unmatched)
            ),
            "_slice": self._answering_slices(output_probes, is_unmatched),
        }
        in_slice = chunk["_slice"].is_valid().to_numpy()
        candidate_idx = np.flatnonzero(
            in_slice & ~is_probe & (values < _NO_MATCH_SENTINEL)
        )
        # The offset resets the running minimum at each group boundary.
        running_min = np.minimum.accumulate(
            values[candidate_idx] - group_ids[candidate_idx] * (len(values) + 1)
        )
        extremes = chunk.take(
            candidate_idx[np.diff(running_min, prepend=len(values) + 1) < 0]
        )
        output = pa.concat_tables([pa.table(result_columns, chunk.schema), extremes])
        return output, chunk.take(probe_idx[is_pending])

    def _answering_slices(self, probes: pa.Table, is_unmatched: np.ndarray) -> pa.Array:
        """For each probe with no match in its own slice, find the first later slice with one."""
        is_cross_slice = is_unmatched & probes["_slice"].is_valid().to_numpy()
        if not is_cross_slice.any():
            return pa.nulls(probes.num_rows, pa.int32())
        probe_slices = probes["_slice"].fill_null(0).to_numpy()
        num_slices = len(self.slice_extremes)
        extremes = self.slice_extremes.cast(probes["_value"].type)
        values, thresholds = self.ranks(
            pa.chunked_array(extremes.chunks + probes["_value"].chunks)
        )
        target_slices = first_below(
            values[:num_slices], probe_slices + 1, thresholds[num_slices:]
        )
        has_target = is_cross_slice & (
            target_slices <= np.asarray(self.last_slices)[probe_slices]
        )
        return pa.array(target_slices, pa.int32(), mask=~has_target)

    def ranks(self, column: pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
        """Return value and threshold ranks that reduce the comparison to `value < threshold`."""
        ranks = pc.rank(column, tiebreaker="dense").to_numpy().astype(np.int64)
        if self.upward:
            ranks = len(ranks) + 1 - ranks
        is_valid = column.is_valid().to_numpy()
        return np.where(is_valid, ranks, _NO_MATCH_SENTINEL), np.where(
            is_valid, ranks + self.inclusive, 0
        )
