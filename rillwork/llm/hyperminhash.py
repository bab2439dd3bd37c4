"""Word shingles and their HyperMinHash sketches.

A sketch partitions the shingle hashes into buckets and stores each bucket's minimum in 16 bits: its
leading-zero count, and the mantissa bits after its first set bit. See Yu and Weber,
"HyperMinHash: MinHash in LogLog space", 2017.
"""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from xxhash import xxh3_64_intdigest

from rillwork.llm.blocks import flatten_to_bytes, is_ascii_space

BUCKET_BITS = 8
BUCKETS = 1 << BUCKET_BITS
MANTISSA_BITS = 10

# Four registers form one 64-bit LSH band.
BAND_REGISTERS = 4
BANDS = BUCKETS // BAND_REGISTERS

_EMPTY = 0
_LONG_WORD_BYTES = 32
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def shingle_hashes(texts: pa.Array, shingle_size: int) -> list[np.ndarray]:
    """Return the sorted, distinct hashes of each text's shingles of `shingle_size` words.

    ASCII letters are lowercased. A shorter text has one shingle, and a text without words has none.
    """
    word_hashes, offsets = _hash_words(pc.ascii_lower(texts.fill_null("")))
    ngram_hashes = [word_hashes[:0], word_hashes]
    for shift in range(1, shingle_size):
        ngram_hashes.append(
            _mix_bits(ngram_hashes[-1][:-1] * _HASH_MULTIPLIER + word_hashes[shift:])
        )
    hash_sets = []
    for start, n_words in zip(offsets.tolist(), np.diff(offsets).tolist()):
        hashes = np.sort(
            ngram_hashes[min(n_words, shingle_size)][
                start : start + max(n_words - shingle_size + 1, 1)
            ]
        )
        hash_sets.append(
            np.concatenate([hashes[:1], hashes[1:][hashes[1:] != hashes[:-1]]])
        )
    return hash_sets


def compute_sketches(hash_sets: Sequence[np.ndarray]) -> np.ndarray:
    """Return one row of registers per hash set. Empty buckets hold 0."""
    hashes = np.concatenate(hash_sets)
    set_indices = np.repeat(
        np.arange(len(hash_sets)), [len(hash_set) for hash_set in hash_sets]
    )
    register_indices = set_indices * BUCKETS + (hashes % BUCKETS).astype(np.intp)
    min_hashes = np.ones(len(hash_sets) * BUCKETS)
    np.minimum.at(min_hashes, register_indices, ((hashes >> 12) + 0.5) / 2**52)
    fractions, exponents = np.frexp(min_hashes)
    mantissas = ((2 * fractions - 1) * 2**MANTISSA_BITS).astype(np.int32)
    registers = (1 - exponents) << MANTISSA_BITS | mantissas
    return registers.astype("<u2").reshape(-1, BUCKETS)


def band_keys(registers: np.ndarray) -> np.ndarray:
    """Return `BANDS` LSH keys per sketch. At similarity J, each key collides with probability J^4.

    Each empty bucket first copies the first non-empty one in its own fixed random probe order.
    Otherwise all short texts would collide (Shrivastava, "Optimal densification", ICML 2017).
    """
    densified = registers.copy()
    rows, buckets = np.nonzero(
        (registers == _EMPTY) & registers.any(axis=1, keepdims=True)
    )
    random_keys = _mix_bits(
        np.arange(1, BUCKETS**2 + 1, dtype=np.uint64) * _HASH_MULTIPLIER
    ).reshape(BUCKETS, BUCKETS)
    for probe_buckets in np.argsort(random_keys, axis=0):
        densified[rows, buckets] = fill_values = registers[rows, probe_buckets[buckets]]
        rows = rows[fill_values == _EMPTY]
        buckets = buckets[fill_values == _EMPTY]
        if not len(rows):
            break
    return (_mix_bits(densified.view("<u8")) + random_keys[0, :BANDS]).view(np.int64)


def estimate_jaccard(
    left: np.ndarray, right: np.ndarray, left_sizes: np.ndarray, right_sizes: np.ndarray
) -> np.ndarray:
    """Estimate row-wise Jaccard similarity, correcting for expected random register collisions."""
    n_matches = ((left == right) & (left != _EMPTY)).sum(axis=1)
    n_occupied = ((left | right) != _EMPTY).sum(axis=1)
    equal_zeros_prob = (
        _leading_zero_distribution(left_sizes) * _leading_zero_distribution(right_sizes)
    ).sum(axis=1)
    expected_collisions = BUCKETS * equal_zeros_prob / 2**MANTISSA_BITS
    return np.maximum(n_matches - expected_collisions, 0) / np.maximum(
        n_occupied - expected_collisions, 1
    )


def _hash_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hash all words, eight bytes at a time. Return the hashes and each text's offsets."""
    padding_args = pa.scalar(" " * 8, texts.type), pa.scalar("", texts.type)
    data, offsets = flatten_to_bytes(pc.binary_join_element_wise(texts, *padding_args))
    boundaries = np.flatnonzero(np.diff(is_ascii_space(data), prepend=True))
    starts = boundaries[::2]
    lengths = boundaries[1::2] - boundaries[::2]
    uint64_windows = np.ndarray(len(data) - 7, "<u8", data, strides=(1,))

    hashes = lengths.astype(np.uint64)
    pending = np.arange(len(starts))
    for byte_offset in range(0, _LONG_WORD_BYTES, 8):
        excess_bits = 8 * np.maximum(byte_offset + 8 - lengths[pending], 0).astype(
            np.uint64
        )
        chunks = uint64_windows[starts[pending] + byte_offset] << excess_bits
        hashes[pending] = _mix_bits(hashes[pending] * _HASH_MULTIPLIER + chunks)
        pending = pending[lengths[pending] > byte_offset + 8]
    for i in pending:
        hashes[i] = xxh3_64_intdigest(data[starts[i] : starts[i] + lengths[i]])
    return hashes, np.searchsorted(starts, offsets)


def _leading_zero_distribution(sizes: np.ndarray) -> np.ndarray:
    """Return, per set size, the distribution of leading-zero counts in a bucket's minimum hash."""
    survival_probs = np.exp(
        np.outer(sizes, np.log1p(-(0.5 ** np.arange(BUCKET_BITS, 64))))
    )
    return np.diff(survival_probs, axis=1)


def _mix_bits(values: np.ndarray) -> np.ndarray:
    values = (values ^ values >> 32) * _HASH_MULTIPLIER
    values = (values ^ values >> 29) * _HASH_MULTIPLIER
    return values ^ values >> 32
