"""Minimizer-based suffix sampling and exact byte-level comparison.

A *window* is a substring of the minimum duplicate length. Each window selects one position, its
*minimizer*, based only on its content, so identical windows select suffixes with a common prefix.
Only these suffixes are indexed, about one per `window / 3` bytes, without missing any duplicate.

A suffix's *stem* is the fixed-length prefix contained in every window that selects it. Its
*context* is the text covered by those windows.
"""

from collections.abc import Sequence

import numpy as np
from xxhash import xxh3_64_intdigest

HEAD_BYTES = 8

# `head` encodes a suffix's leading bytes as an order-preserving integer; `stem` and `context` are
# hashes. The context spans `length` bytes from `start`, with the suffix at offset `lead` within it.
# When periodic text repeats a context consecutively, `end` is the end of the last repetition.
SUFFIX_FIELDS = (
    "head bigint, stem bigint, context bigint, start int, end int, length int, lead int"
)

_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_SIGN_BIT = np.uint64(1 << 63)
_LOW_32_MASK = np.uint64(2**32 - 1)


def stem_bytes(window: int) -> int:
    """Return the stem length. Longer stems give fewer false matches but require more suffixes."""
    return max(HEAD_BYTES, window // 3)


def select_suffixes(text: bytes, window: int) -> np.ndarray:
    """Return a row of `SUFFIX_FIELDS` for each suffix that starts at a window's minimizer."""
    n_windows = len(text) - window + 1
    stem_length = stem_bytes(window)
    if n_windows < 1:
        return np.empty((0, 7), np.int64)
    heads = np.ndarray(len(text) - stem_length + 1, ">u8", text, strides=(1,)).astype(
        np.uint64
    )

    # Take the sliding-window minimum of the head hashes, breaking ties by leftmost position.
    packed_hashes = (
        heads ^ heads >> 29
    ) * _HASH_MULTIPLIER & ~_LOW_32_MASK | np.arange(len(heads), dtype=np.uint64)
    width = 1
    while step := min(width, len(packed_hashes) - n_windows):
        packed_hashes = np.minimum(packed_hashes[:-step], packed_hashes[step:])
        width += step
    starts = [
        0,
        *(np.flatnonzero(packed_hashes[1:] != packed_hashes[:-1]) + 1).tolist(),
    ]
    minimizers = packed_hashes[starts] & _LOW_32_MASK

    rows: list[list[int]] = []
    sortable_heads = (heads[minimizers] ^ _SIGN_BIT).tolist()
    for head, position, start, next_start in zip(
        sortable_heads, minimizers.tolist(), starts, [*starts[1:], n_windows]
    ):
        end = next_start + window - 1
        context_hash = xxh3_64_intdigest(text[start:end])
        if rows and rows[-1][2] == context_hash:
            rows[-1][4] = end
        else:
            stem_hash = xxh3_64_intdigest(text[position : position + stem_length])
            rows.append(
                [
                    head,
                    stem_hash,
                    context_hash,
                    start,
                    end,
                    end - start,
                    position - start,
                ]
            )
    return np.array(rows, np.uint64).view(np.int64)


def find_repeated_extents(
    contexts: Sequence[bytes], suffix_offsets: np.ndarray, window: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Find the windows shared by two or more contexts.

    Returns the indices of the matching contexts and, for each, the start offset of its first shared
    window and the end offset of its last. These windows overlap at the stem, so the range between
    them has no gaps.

    The suffixes and the reversed text preceding them are sorted separately. Two windows are equal
    if, in both sort orders, they fall in the same run with a sufficient longest common prefix (LCP).
    """
    max_offset = window - stem_bytes(window)
    lengths = np.array([len(context) for context in contexts])
    padded = (
        (bytes(max_offset - suffix_offset) + context).ljust(max_offset + window, b"\0")
        for context, suffix_offset in zip(contexts, suffix_offsets.tolist())
    )
    aligned = np.frombuffer(b"".join(padded), np.uint8).reshape(len(contexts), -1)
    forward_ranks, forward_lcp = _sort_with_common_prefixes(aligned[:, max_offset:])
    backward_ranks, backward_lcp = _sort_with_common_prefixes(
        aligned[:, max_offset::-1]
    )

    starts = lengths.copy()
    ends = np.zeros_like(lengths)
    for suffix_offset in range(max_offset + 1):
        window_starts = suffix_offsets - suffix_offset
        rows = np.flatnonzero(
            (window_starts >= 0) & (window_starts + window <= lengths)
        )
        forward_runs = np.cumsum(forward_lcp < window - suffix_offset)[
            forward_ranks[rows]
        ]
        backward_runs = np.cumsum(backward_lcp <= suffix_offset)[backward_ranks[rows]]
        run_keys = forward_runs << 32 | backward_runs
        _, group_ids, group_sizes = np.unique(
            run_keys, return_inverse=True, return_counts=True
        )
        rows = rows[group_sizes[group_ids] > 1]
        starts[rows] = window_starts[rows]
        ends[rows] = np.maximum(ends[rows], window_starts[rows] + window)
    matched_indices = np.flatnonzero(ends)
    return matched_indices, starts[matched_indices], ends[matched_indices]


def _sort_with_common_prefixes(strings: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return each row's sort rank and, in sorted order, its LCP length with the previous row."""
    strings = np.ascontiguousarray(strings)
    order = np.argsort(strings.view(f"S{strings.shape[1]}").ravel(), kind="stable")
    mismatches = np.ones((len(strings), strings.shape[1] + 1), bool)
    mismatches[1:, :-1] = strings[order[1:]] != strings[order[:-1]]
    return np.argsort(order), mismatches.argmax(axis=1)
