"""Fixed-width word encoding, so that a window of bytes corresponds to a window of words."""

from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from xxhash import xxh3_64_intdigest

from rillwork.llm.blocks import to_byte_strings, is_ascii_space

# Each byte holds 7 bits of the word's hash. The high bit marks the start of a word.
CODE_BYTES = 6


def word_codes(texts: pa.Array) -> pa.Array:
    """Return the concatenated word codes of each text, discarding whitespace."""
    splits = pc.ascii_split_whitespace(texts)
    is_word = pc.not_equal(pc.binary_length(splits.flatten()), 0)
    words = splits.flatten().filter(is_word).dictionary_encode()
    hashes = np.fromiter(
        map(xxh3_64_intdigest, to_byte_strings(words.dictionary)), "<u8"
    )
    codes = hashes.view(np.uint8).reshape(-1, 8)[:, :CODE_BYTES] & 0x7F
    codes[:, 0] |= 0x80

    encoded = codes.take(words.indices.to_numpy(), axis=0).tobytes()
    text_indices = pc.list_parent_indices(splits).filter(is_word).to_numpy()
    offsets = np.searchsorted(text_indices, np.arange(len(texts) + 1)) * CODE_BYTES
    return pa.array(
        [encoded[start:end] for start, end in pairwise(offsets.tolist())], pa.binary()
    )


def to_text_ranges(
    texts: pa.Array, code_ranges: pa.Array
) -> list[list[tuple[int, int]]]:
    """Map each text's code ranges to the byte ranges of the words they fully cover."""

    def to_byte_ranges(text: bytes, ranges: list[dict]) -> list[tuple[int, int]]:
        is_space = is_ascii_space(np.frombuffer(b" " + text + b" ", np.uint8))
        offsets = np.flatnonzero(is_space[1:] != is_space[:-1]).reshape(-1, 2)
        word_ranges = (
            (-(-r["start"] // CODE_BYTES), r["end"] // CODE_BYTES - 1) for r in ranges
        )
        return [
            (offsets.item(first, 0), offsets.item(last, 1))
            for first, last in word_ranges
        ]

    return list(map(to_byte_ranges, to_byte_strings(texts), code_ranges.to_pylist()))
