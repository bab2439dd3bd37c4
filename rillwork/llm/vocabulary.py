"""A byte-level BPE vocabulary, as arrays that tasks can look up many values in at once."""

import base64
import os
from collections.abc import Sequence
from pathlib import Path

import numpy as np
import pandas as pd

from rillwork.llm.blocks import lengths_to_offsets

DEFAULT_RANK_FILE = "byte_bpe_50k.tiktoken"

# The pattern that the rank files were made with. No token spans two of its matches.
PRE_TOKEN_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

NO_MERGE = -1


class Vocabulary:
    """Tokens in the order in which BPE training made them. A token's id is its rank."""

    def __init__(self, tokens: Sequence[bytes]):
        ranks = {token: rank for rank, token in enumerate(tokens)}
        if any(bytes([byte]) not in ranks for byte in range(256)):
            raise ValueError(
                "a byte-level vocabulary needs a token for every single byte"
            )
        self.size = len(tokens)
        self.byte_ids = np.array(
            [ranks[bytes([byte])] for byte in range(256)], np.int32
        )
        self.token_bytes = np.frombuffer(b"".join(tokens), np.uint8)
        self.token_offsets = lengths_to_offsets([len(token) for token in tokens])
        merges = {
            ranks[token[:cut]] * self.size + ranks[token[cut:]]: rank
            for token, rank in ranks.items()
            for cut in range(1, len(token))
            if token[:cut] in ranks and token[cut:] in ranks
        }
        self._pairs = pd.Index(list(merges), dtype=np.int64)
        # A pair that is not found has position -1, and so reads the last entry.
        self._pair_ranks = np.array([*merges.values(), NO_MERGE], np.int32)

    @classmethod
    def load(cls, path: str | None = None) -> "Vocabulary":
        """Read a file of `<base64 token> <rank>` lines, by default from `$TOKENIZER_DIR`."""
        file = (
            Path(path) if path else Path(os.environ["TOKENIZER_DIR"], DEFAULT_RANK_FILE)
        )
        lines = (line.split() for line in file.read_bytes().splitlines() if line)
        tokens = {int(rank): base64.b64decode(token) for token, rank in lines}
        if tokens.keys() != set(range(len(tokens))):
            raise ValueError(f"the ranks in {file} do not run from 0 without gaps")
        return cls([tokens[rank] for rank in range(len(tokens))])

    def merge_ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return the token that each pair of tokens merges into, or `NO_MERGE`."""
        return self._pair_ranks[
            self._pairs.get_indexer(left.astype(np.int64) * self.size + right)
        ]
