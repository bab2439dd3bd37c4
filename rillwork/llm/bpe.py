"""Byte-level BPE that applies each merge across many words at once instead of word by word.

Each task reads several megabytes of documents at a time and stores their distinct words as linked
lists of tokens. An inverted index maps each mergeable pair to its positions. Merges are applied in
rank order, each at all its positions at once, and only the adjacent pairs are reindexed.
Words are never shuffled: re-encoding a word in another block is cheaper than shuffling it.
"""

import heapq

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rillwork.llm.blocks import (
    flatten_to_bytes,
    gather,
    is_ascii_space,
    map_blocks,
    lengths_to_offsets,
    split_bytes,
)
from rillwork.llm.corpus import repartition_small_input
from rillwork.llm.vocabulary import NO_MERGE, PRE_TOKEN_PATTERN, Vocabulary

REPLAY_BYTES = 6 * 2**20

_NO_POSITION = -1
_INDEXING_STEP = 2**18

# A placeholder character for each UTF-8 byte length that is not a letter, number or whitespace.
_SYMBOLS = {2: "§", 3: "€", 4: "𝄞"}


def encode(
    docs: DataFrame,
    vocabulary: Vocabulary,
    packed: bool = False,
    block_bytes: int = REPLAY_BYTES,
) -> DataFrame:
    """Return `doc_id`, `n_tokens` and `token_ids` for every row, without special tokens.

    Token ids are an array or, if `packed`, a binary value of little-endian 32-bit integers, as read
    by training data loaders. Null or empty text has no tokens. Rows are encoded independently, so
    null and duplicate document ids pass through; other columns are ignored. Texts are never
    truncated, and empty input gives an empty result.
    """

    def encode_block(doc_ids: pa.Array, texts: pa.Array) -> list:
        ids, offsets = encode_texts(texts, vocabulary)
        if packed:
            token_ids = split_bytes(ids.astype("<u4").view(np.uint8), 4 * offsets)
        else:
            token_ids = pa.ListArray.from_arrays(offsets, ids)
        return [doc_ids, np.diff(offsets), token_ids]

    schema = f"doc_id bigint, n_tokens bigint, token_ids {'binary' if packed else 'array<int>'}"
    return map_blocks(
        repartition_small_input(docs.select("doc_id", "text")),
        encode_block,
        schema,
        block_bytes,
    )


def decode(encoded_df: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Decode `token_ids`, in packed or array form, into a `decoded` column.

    The result is binary because a sequence may end mid-character. It is null if `token_ids` is
    null, or if any id is null, truncated or out of vocabulary.
    """

    @F.arrow_udf("binary")
    def decode_udf(token_ids: pa.Array) -> pa.Array:
        return _decode_ids(token_ids, vocabulary)

    return encoded_df.withColumn("decoded", decode_udf("token_ids"))


def encode_texts(
    texts: pa.Array, vocabulary: Vocabulary
) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated token ids of all texts and the offsets that delimit each text."""
    data, text_offsets = flatten_to_bytes(texts)
    if not len(data):
        return np.empty(0, np.int32), text_offsets

    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[:-2] = _mark_pre_token_starts(data[:-1], data[1:])
    is_boundary[text_offsets - 1] = False
    is_boundary[text_offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    words = split_bytes(data, boundaries).dictionary_encode()

    word_bytes, word_offsets = flatten_to_bytes(words.dictionary)
    starts, tokens = replay_merges(
        word_bytes, _pre_token_offsets(words.dictionary), vocabulary
    )
    ids, offsets = gather(tokens, np.searchsorted(starts, word_offsets), words.indices)
    return ids, offsets[np.searchsorted(boundaries, text_offsets)]


def replay_merges(
    data: np.ndarray, offsets: np.ndarray, vocabulary: Vocabulary
) -> tuple[np.ndarray, np.ndarray]:
    """Apply BPE merges between consecutive offsets. Return each token's start offset and id."""
    tokens = vocabulary.byte_ids[data]
    next_pos = np.arange(1, len(data) + 1, dtype=np.int32)
    prev_pos = next_pos - 2
    prev_pos[offsets[:-1]] = next_pos[offsets[1:] - 1] = _NO_POSITION
    index = _PairIndex(len(data))

    def index_pairs(left_pos: np.ndarray) -> None:
        index.post(
            left_pos,
            vocabulary.merge_ranks(tokens[left_pos], tokens[next_pos[left_pos]]),
        )

    for start in range(0, len(data), _INDEXING_STEP):
        successors = next_pos[start : start + _INDEXING_STEP]
        index_pairs(successors[successors != _NO_POSITION] - 1)
    while index:
        rank, left_pos = index.pop_lowest()
        if not len(left_pos):
            continue
        left_pos = _select_leftmost_disjoint(left_pos, next_pos[left_pos])
        right_pos = next_pos[left_pos]
        tokens[left_pos], tokens[right_pos] = rank, _NO_POSITION
        index.withdraw(right_pos)
        next_pos[left_pos] = next_pos[right_pos]
        non_tail_pos = left_pos[next_pos[left_pos] != _NO_POSITION]
        prev_pos[next_pos[non_tail_pos]] = non_tail_pos
        predecessors = prev_pos[left_pos]
        index_pairs(
            np.concatenate([predecessors[predecessors != _NO_POSITION], non_tail_pos])
        )

    starts = np.flatnonzero(tokens != _NO_POSITION)
    return starts, tokens[starts]


class _PairIndex:
    """Inverted index from merge rank to pair positions. Stale positions are skipped on read."""

    def __init__(self, size: int):
        self._rank_at = np.full(size, NO_MERGE, np.int32)
        self._postings: dict[int, list[np.ndarray]] = {}
        self._waiting: list[int] = []

    def __bool__(self) -> bool:
        return bool(self._waiting)

    def post(self, positions: np.ndarray, ranks: np.ndarray) -> None:
        self._rank_at[positions] = ranks
        entries = np.sort((ranks.astype(np.int64) << 32 | positions)[ranks != NO_MERGE])
        ranks = entries >> 32
        positions = entries.astype(np.int32)
        run_starts = np.flatnonzero(_mark_run_starts(ranks)).tolist()
        for rank, start, end in zip(
            ranks[run_starts].tolist(), run_starts, [*run_starts[1:], None]
        ):
            if rank not in self._postings:
                heapq.heappush(self._waiting, rank)
            self._postings.setdefault(rank, []).append(positions[start:end])

    def withdraw(self, positions: np.ndarray) -> None:
        self._rank_at[positions] = NO_MERGE

    def pop_lowest(self) -> tuple[int, np.ndarray]:
        rank = heapq.heappop(self._waiting)
        positions = np.concatenate(self._postings.pop(rank))
        positions = np.sort(positions[self._rank_at[positions] == rank])
        return rank, positions[_mark_run_starts(positions)]


def _mark_run_starts(values: np.ndarray) -> np.ndarray:
    is_run_start = np.ones(len(values), bool)
    is_run_start[1:] = values[1:] != values[:-1]
    return is_run_start


def _select_leftmost_disjoint(
    left_pos: np.ndarray, right_pos: np.ndarray
) -> np.ndarray:
    """Resolve overlapping pairs, as in "aaaa", by keeping every other pair from the left."""
    overlaps = right_pos[:-1] == left_pos[1:]
    if not overlaps.any():
        return left_pos
    indices = np.arange(len(left_pos))
    chain_starts = np.maximum.accumulate(
        np.where(np.append(False, overlaps), 0, indices)
    )
    return left_pos[(indices - chain_starts) % 2 == 0]


def _mark_pre_token_starts(byte: np.ndarray, next_byte: np.ndarray) -> np.ndarray:
    """Mark the last whitespace byte before a word, which starts a pre-token in any context."""
    # In UTF-8, all non-ASCII whitespace starts with one of these four lead bytes.
    may_be_space = (
        is_ascii_space(next_byte)
        | (next_byte == 0xC2)
        | ((next_byte >= 0xE1) & (next_byte <= 0xE3))
    )
    return is_ascii_space(byte) & ~may_be_space


def _pre_token_offsets(words: pa.Array) -> np.ndarray:
    """Return the pre-token boundary offsets within the concatenated words."""
    data, offsets = flatten_to_bytes(words)
    # Words that start at a safe boundary can be split together, avoiding a regex call per word.
    starts = offsets[:-1][np.diff(offsets) > 1]
    safe_starts = starts[
        _mark_pre_token_starts(data[starts], data[starts + 1]) & (starts > 0)
    ]
    chunks = split_bytes(
        _mask_newer_unicode_chars(data),
        np.setdiff1d(offsets, safe_starts, assume_unique=True),
    )
    pre_tokenize = regex.compile(PRE_TOKEN_PATTERN).findall
    pre_tokens = [
        token for chunk in chunks.to_pylist() for token in pre_tokenize(chunk.decode())
    ]
    return flatten_to_bytes(pa.array(pre_tokens, pa.large_string()))[1]


def _mask_newer_unicode_chars(data: np.ndarray) -> np.ndarray:
    """Replace letters and numbers that only `regex` recognizes with symbols of equal byte length.

    `regex` uses a newer Unicode version than Arrow and tiktoken, which split them as symbols.
    """
    text = data.tobytes().decode()
    alnum_chars = pa.array(
        regex.findall(r"[\p{L}\p{N}]", "".join(set(text))), pa.string()
    )
    if not (
        newer_chars := alnum_chars.filter(
            pc.invert(pc.utf8_is_alnum(alnum_chars))
        ).to_pylist()
    ):
        return data
    replacements = {ord(char): _SYMBOLS[len(char.encode())] for char in newer_chars}
    return np.frombuffer(text.translate(replacements).encode(), np.uint8)


def _decode_ids(token_ids: pa.Array, vocabulary: Vocabulary) -> pa.Array:
    if len(token_ids) > 1 and token_ids.nbytes > REPLAY_BYTES:
        halves = token_ids[: len(token_ids) // 2], token_ids[len(token_ids) // 2 :]
        return pa.concat_arrays([_decode_ids(half, vocabulary) for half in halves])

    is_valid = token_ids.is_valid().to_numpy(zero_copy_only=False)
    if pa.types.is_list(token_ids.type):
        ids = token_ids.flatten().fill_null(-1).to_numpy()
        offsets = lengths_to_offsets(token_ids.value_lengths().fill_null(0).to_numpy())
    else:
        data, offsets = flatten_to_bytes(token_ids)
        is_valid &= np.diff(offsets) % 4 == 0
        ids = data[np.repeat(is_valid, np.diff(offsets))].view("<u4")
        offsets = lengths_to_offsets(np.diff(offsets) // 4 * is_valid)

    is_unknown = (ids < 0) | (ids >= vocabulary.size)
    is_valid[np.searchsorted(offsets, np.flatnonzero(is_unknown), "right") - 1] = False
    safe_ids = np.where(is_unknown, 0, ids)
    data, byte_offsets = gather(
        vocabulary.token_bytes, vocabulary.token_offsets, safe_ids
    )
    row_indices = pa.array(np.arange(len(token_ids)), mask=~is_valid)
    return split_bytes(data, byte_offsets[offsets]).take(row_indices).cast(pa.binary())
