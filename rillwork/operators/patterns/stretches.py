"""Executor-side pattern matching over one chunk of sorted events.

Spark has already evaluated the conditions, so each stage only maps a row index to a later one.
"""

from collections.abc import Collection, Iterator, Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from rillwork.operators.patterns.paths import Outcome
from rillwork.operators.threshold_scan import ThresholdScan, first_below

_OUTCOMES = [Outcome.MATCHED, Outcome.TIMEOUT, Outcome.BROKEN, Outcome.WAITING]
_MATCHED, _TIMEOUT, _BROKEN, _WAITING = range(len(_OUTCOMES))


@dataclass(frozen=True)
class Threshold:
    """Compares a row's `value` column with the `limit` column of the row matched at `depth`."""

    value: str
    comparison: str
    limit: str
    depth: int


@dataclass(frozen=True)
class Step:
    """A compiled stage. `fits` names the boolean column that flags rows meeting its condition."""

    fits: str
    strict: bool
    thresholds: tuple[Threshold, ...]


@dataclass(frozen=True)
class ScanPattern:
    """A compiled pattern. `span` is its time bound in ticks."""

    name: str
    steps: tuple[Step, ...]
    span: int | None


def without_copies(
    groups: Sequence[str], order: Sequence[str], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Deduplicate sorted rows on the group and order columns, and add the `_opens_group` flag."""
    prev_row = None
    for batch in filter(len, batches):
        rows = pa.concat_batches([batch[:1] if prev_row is None else prev_row, batch])
        is_group_start = _detect_row_changes(rows, groups)
        is_group_start[0] |= prev_row is None
        is_new = is_group_start | _detect_row_changes(rows, order)
        prev_row = batch[-1:]
        yield batch.append_column("_opens_group", pa.array(is_group_start)).filter(
            is_new
        )


class SortedChunk:
    """Consecutive rows of sorted groups. A group is a whole key or one slice of a hot key.

    `fields` maps each event field to the column that holds it.
    """

    def __init__(
        self, rows: pa.RecordBatch, fields: Mapping[str, str], more_to_come: bool
    ):
        self._rows = rows
        self._size = rows.num_rows
        self._encoded = {}
        self._events = pa.StructArray.from_arrays(
            [rows[c] for c in fields.values()], list(fields)
        )
        is_group_start = self._flags("_opens_group")
        is_sliced = self._flags("_sliced")
        group_starts = np.union1d([0], np.flatnonzero(is_group_start))
        group_sizes = np.diff(group_starts, append=self._size)
        self._last = np.repeat(group_starts + group_sizes - 1, group_sizes)
        self._key_goes_on = is_sliced | (more_to_come & (self._last == self._size - 1))
        self._entries = group_starts[
            is_sliced[group_starts] | ~is_group_start[group_starts]
        ]

    def follow(
        self,
        patterns: Sequence[ScanPattern],
        events_of: Mapping[str, Collection[Outcome]],
    ) -> Iterator[pa.RecordBatch]:
        """Yield the `pattern`, `outcome` and `events` of the attempts that start in this chunk.

        Attempts that may end in a later chunk are marked as waiting. Rows with a null pattern hold
        candidate events for waiting attempts from this chunk or an earlier one.

        Finished attempts whose outcome is not in their pattern's `events_of` are aggregated into
        one row per outcome, with no events and the attempt count in `times`.
        """
        is_needed = np.zeros(self._size, bool)
        for pattern in patterns:
            paths, outcomes = self._attempts(pattern)
            detail = np.isin(
                outcomes, [_WAITING, *map(_OUTCOMES.index, events_of[pattern.name])]
            )
            yield self._batch(pattern.name, outcomes[detail], paths[detail])
            agg_outcomes, counts = np.unique(outcomes[~detail], return_counts=True)
            yield self._batch(
                pattern.name,
                agg_outcomes,
                np.empty((len(agg_outcomes), 0), int),
                counts,
            )
            waiting_paths = paths[outcomes == _WAITING]
            is_needed[waiting_paths[waiting_paths >= 0]] = True
            is_needed |= self._open_to_earlier_attempts(pattern)
        indices = np.flatnonzero(is_needed)
        yield self._batch(None, np.full(len(indices), _WAITING), indices[:, None])

    def _attempts(self, pattern: ScanPattern) -> tuple[np.ndarray, np.ndarray]:
        """Return each attempt's matched row index per stage (-1 if none) and its outcome."""
        starts = np.flatnonzero(self._flags(pattern.steps[0].fits))
        ends = self._last_in_time(starts, pattern.span)
        may_continue = self._key_goes_on[starts] & (ends == self._last[starts])
        paths = np.full((len(starts), len(pattern.steps)), -1)
        paths[:, 0] = starts
        outcomes = np.where(may_continue, _WAITING, _TIMEOUT)
        active = np.arange(len(starts))
        for depth, step in enumerate(pattern.steps[1:], start=1):
            next_rows = self._take(step, paths[active, :depth], ends[active])
            in_window = next_rows <= ends[active]
            active = active[in_window]
            next_rows = next_rows[in_window]
            is_match = self._flags(step.fits)[next_rows]
            for threshold in step.thresholds if step.strict else ():
                values, limits = self._ranks(threshold)
                is_match &= values[next_rows] < limits[paths[active, threshold.depth]]
            outcomes[active[~is_match]] = _BROKEN
            active = active[is_match]
            paths[active, depth] = next_rows[is_match]
        outcomes[active] = _MATCHED
        return paths, outcomes

    def _take(self, step: Step, paths: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Return the next row index for each path. An index past its end means there is none."""
        if step.strict:
            return paths[:, -1] + 1
        candidates = np.flatnonzero(self._flags(step.fits))
        indices = np.searchsorted(candidates, paths[:, -1], "right")
        checks = []
        for threshold in step.thresholds:
            values, limits = self._ranks(threshold)
            values = values[candidates]
            limits = limits[paths[:, threshold.depth]]
            indices = first_below(values, indices, limits)
            checks.append((values, limits))
        if len(checks) > 1:
            indices = _first_below_all(
                checks, indices, np.searchsorted(candidates, ends, "right")
            )
        return np.append(candidates, self._size)[indices]

    def _open_to_earlier_attempts(self, pattern: ScanPattern) -> np.ndarray:
        """Return a mask of the rows that an attempt entering this chunk at any stage could match.

        With no threshold, only the first candidate can match. With one, only a candidate that sets
        a new running minimum rank can. With several, any candidate can.
        """
        in_window, reachable, mask = np.zeros((3, self._size), bool)
        for start, end in zip(
            self._entries, self._last_in_time(self._entries, pattern.span)
        ):
            in_window[start : end + 1] = True
        for step in pattern.steps[1:]:
            is_search_start = np.append(False, reachable[:-1])
            is_search_start[self._entries] = True
            reachable = in_window & (
                is_search_start if step.strict else self._flags(step.fits)
            )
            if not step.strict and len(step.thresholds) < 2:
                indices = np.flatnonzero(reachable)
                max_rank = 2 * self._size + 1
                ranks = (
                    self._ranks(step.thresholds[0])[0][indices]
                    if step.thresholds
                    else 0
                )
                # The offset resets the running minimum wherever a search may start.
                offsets = np.cumsum(is_search_start)[indices] * (max_rank + 1)
                running_min = np.minimum.accumulate(
                    np.minimum(ranks, max_rank) - offsets
                )
                reachable[indices] = np.diff(running_min, prepend=max_rank + 1) < 0
            mask |= reachable
        return mask

    def _last_in_time(self, starts: np.ndarray, span: int | None) -> np.ndarray:
        """Binary search each start's group for the last row less than `span` ticks later."""
        low, high = starts, self._last[starts]
        if span is None:
            return high
        # Unsigned differences of ascending timestamps cannot overflow.
        ticks = self._rows["_ticks"].to_numpy().view(np.uint64)
        start_ticks = ticks[starts]
        while (low < high).any():
            mid = (low + high + 1) // 2
            in_window = ticks[mid] - start_ticks < span
            low = np.where(in_window, mid, low)
            high = np.where(in_window, high, mid - 1)
        return low

    def _flags(self, name: str) -> np.ndarray:
        return self._rows[name].fill_null(False).to_numpy(zero_copy_only=False)

    def _ranks(self, threshold: Threshold) -> tuple[np.ndarray, np.ndarray]:
        """Rank every row's value and limit so that the comparison reduces to value < limit."""
        cols = tuple(dict.fromkeys([threshold.value, threshold.limit]))
        if cols not in self._encoded:
            operands = pa.concat_arrays([self._rows[col] for col in cols])
            self._encoded[cols] = operands.dictionary_encode(null_encoding="encode")
        distinct = self._encoded[cols].dictionary
        indices = self._encoded[cols].indices.to_numpy()
        scan = ThresholdScan(
            threshold.comparison[0] == ">", threshold.comparison[-1] == "="
        )
        values, limits = scan.ranks(pa.chunked_array([distinct]))
        return values[indices[: self._size]], limits[indices[-self._size :]]

    def _batch(
        self,
        name: str | None,
        outcomes: np.ndarray,
        paths: np.ndarray,
        count: np.ndarray | int = 1,
    ) -> pa.RecordBatch:
        is_matched = paths >= 0
        offsets = np.append(0, np.cumsum(is_matched.sum(axis=1))).astype(np.int32)
        columns = {
            "pattern": pa.repeat(pa.scalar(name, pa.string()), len(paths)),
            "outcome": pa.array([outcome.value for outcome in _OUTCOMES]).take(
                outcomes
            ),
            "events": pa.ListArray.from_arrays(
                offsets, self._events.take(paths[is_matched])
            ),
            "times": np.full(len(paths), count, np.int32),
        }
        return pa.record_batch(columns)


def _detect_row_changes(rows: pa.RecordBatch, columns: Sequence[str]) -> np.ndarray:
    """Return whether each row after the first differs from the previous row in any of `columns`."""
    changed = np.zeros(rows.num_rows - 1, bool)
    for column in columns:
        prev, curr = rows[column][:-1], rows[column][1:]
        null_diff = pc.xor(prev.is_null(), curr.is_null())
        changed |= pc.coalesce(pc.not_equal(prev, curr), null_diff).to_numpy(
            zero_copy_only=False
        )
    return changed


def _first_below_all(
    checks: Sequence[tuple[np.ndarray, np.ndarray]],
    starts: np.ndarray,
    stops: np.ndarray,
) -> np.ndarray:
    """Like `first_below`, but for several (values, limits) pairs, up to `stops` (exclusive).

    As searches finish, the rest scan more positions per pass, so memory use stays roughly constant.
    """
    count = len(checks[0][0])
    result, active, offset = (
        np.full(len(starts), count),
        np.flatnonzero(starts < stops),
        0,
    )
    while len(active):
        width = min(offset, count // len(active)) + 1
        idx = np.minimum(
            starts[active, None] + offset + np.arange(width), stops[active, None] - 1
        )
        matches = np.all(
            [values[idx] < limits[active, None] for values, limits in checks], axis=0
        )
        has_match = matches.any(axis=1)
        result[active[has_match]] = idx[has_match, matches[has_match].argmax(axis=1)]
        offset += width
        active = active[~has_match & (starts[active] + offset < stops[active])]
    return result
