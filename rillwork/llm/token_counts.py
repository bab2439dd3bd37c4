"""Incremental token counting that avoids re-encoding whole documents after edits.

Each document is split at pre-token boundaries into leaves of a few hundred characters. A segment
tree over the leaves stores the character and token counts of every subtree. An edit locates the
affected leaves by character offset, re-encodes only those, and updates their ancestors' sums.
"""

import re
from collections.abc import Sequence
from dataclasses import dataclass, field
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rillwork.llm.blocks import map_blocks
from rillwork.llm.bpe import REPLAY_BYTES, encode_texts
from rillwork.llm.corpus import repartition_small_input, text_or_empty
from rillwork.llm.vocabulary import Vocabulary

LEAF_CHARS = 256

# A leaf ends just before a whitespace character followed by a non-whitespace one. That pair alone
# guarantees a pre-token boundary, so an edit only needs two characters of context.
_LEAF_PATTERN = re.compile(rf".{{1,{LEAF_CHARS}}}.*?(?=[ \t\n]\S|\Z)", re.DOTALL)
_BOUNDARY_CHARS = 2
_MAX_SURPLUS_LEAVES = 2

_TREE_SCHEMA = "doc_id bigint, text string, n_tokens bigint, char_sums array<int>, token_sums array<int>"
_EDIT_STATS_SCHEMA = (
    "token_change bigint, n_applied int, n_refused int, n_encoded_chars bigint"
)


def build_token_trees(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Return `doc_id`, `text`, `n_tokens` and the tree's `char_sums` and `token_sums` per row.

    Store the result and pass it to `apply_edits`. Null text becomes an empty string with zero
    tokens. Null and duplicate ids pass through; other columns are ignored. Texts are never
    truncated, and an empty input produces an empty result.
    """

    def build_block(doc_ids: pa.Array, texts: pa.Array) -> list:
        leaves = [_LEAF_PATTERN.findall(text) for text in texts.to_pylist()]
        counts = _count_tokens(leaves, vocabulary)
        trees = [
            SegmentTree.over(list(map(len, group)), n)
            for group, n in zip(leaves, counts)
        ]
        return [doc_ids, texts, *_tree_columns(trees)]

    texts_df = repartition_small_input(docs.select("doc_id", text_or_empty()))
    return map_blocks(texts_df, build_block, _TREE_SCHEMA, REPLAY_BYTES)


def apply_edits(
    trees: DataFrame, edits: DataFrame | Column, vocabulary: Vocabulary
) -> DataFrame:
    """Apply edits to the texts in `trees` and update their counts. The result can be edited again.

    An edit replaces the character range [`start`, `end`) of document `doc_id` with `replacement`
    (null deletes the range). Offsets are zero-based and refer to the text before this call. Each
    document's edits are deduplicated and applied in (`start`, `end`, `replacement`) order. An edit
    is rejected if its range is null, reversed or out of bounds, or overlaps an earlier edit. Edits
    with unknown or null ids are ignored; rows that share an id each receive that id's edits.

    Edits derived from the row itself can be passed as an array column to avoid a join.

    The result adds `token_change`, `n_applied`, `n_refused` and `n_encoded_chars`.
    """

    def edit_block(doc_ids: pa.Array, *columns: pa.Array) -> list:
        rows = zip(*(column.to_pylist() for column in columns))
        revisions = [
            _Revision(
                text,
                SegmentTree(chars, tokens),
                [Edit(**edit) for edit in doc_edits or []],
            )
            for text, chars, tokens, doc_edits in rows
        ]
        counts_before = [revision.tree.n_tokens for revision in revisions]
        # Replace right to left so that new leaves do not shift the indices of pending regions.
        pending = [
            (r.tree, region) for r in revisions for region in reversed(r.regions)
        ]
        counts = _count_tokens([region.leaves for _, region in pending], vocabulary)
        for (tree, region), tokens in zip(pending, counts):
            tree.replace(
                region.first, region.last, list(map(len, region.leaves)), tokens
            )
        return [
            doc_ids,
            [revision.text for revision in revisions],
            *_tree_columns([revision.tree for revision in revisions]),
            [
                revision.tree.n_tokens - n
                for revision, n in zip(revisions, counts_before)
            ],
            [revision.n_applied for revision in revisions],
            [revision.n_refused for revision in revisions],
            [revision.n_encoded_chars for revision in revisions],
        ]

    def normalize_edit(edit: Column) -> Column:
        replacement = F.coalesce(edit["replacement"], F.lit("")).alias("replacement")
        return F.struct(
            edit["start"].alias("start"), edit["end"].alias("end"), replacement
        )

    tree_columns = ["doc_id", "text", "char_sums", "token_sums"]
    if isinstance(edits, DataFrame):
        by_doc = edits.groupBy("doc_id").agg(
            F.collect_set(F.struct(*Edit._fields)).alias("edits")
        )
        trees = trees.select(tree_columns).join(by_doc, "doc_id", "left")
        edits = F.col("edits")
    distinct_edits = F.array_distinct(F.transform(edits, normalize_edit))
    input_df = trees.select(*tree_columns, distinct_edits.alias("edits"))
    return map_blocks(
        input_df, edit_block, f"{_TREE_SCHEMA}, {_EDIT_STATS_SCHEMA}", REPLAY_BYTES
    )


class Edit(NamedTuple):
    """A replacement for the character range [`start`, `end`)."""

    start: int
    end: int
    replacement: str


@dataclass
class SegmentTree:
    """Subtree sums in heap order: node 1 is the root, and node i has children 2i and 2i + 1."""

    chars: list[int]
    tokens: list[int]

    @classmethod
    def over(cls, chars: list[int], tokens: list[int]) -> "SegmentTree":
        """Build a tree from per-leaf character and token counts."""
        return cls(_subtree_sums(chars), _subtree_sums(tokens))

    @property
    def n_tokens(self) -> int:
        """Return the document's total token count."""
        return self.tokens[1]

    def leaf_at(self, position: int) -> tuple[int, int, int]:
        """Return the index, start and end of the leaf at a character offset clamped to the text."""
        position = max(0, min(position, self.chars[1] - 1))
        node, begin = 1, 0
        while 2 * node < len(self.chars):
            node *= 2
            if position >= begin + self.chars[node]:
                begin += self.chars[node]
                node += 1
        return node - len(self.chars) // 2, begin, begin + self.chars[node]

    def replace(
        self, first: int, last: int, chars: list[int], tokens: list[int]
    ) -> None:
        """Replace leaves `first` through `last` (inclusive) and update their ancestors' sums."""
        n_slots = last - first + 1
        for sums, sizes in ((self.chars, chars), (self.tokens, tokens)):
            width = len(sums) // 2
            low, high = width + first, width + last
            if len(sizes) > n_slots + _MAX_SURPLUS_LEAVES:
                leaves = sums[width:low] + sizes + sums[high + 1 :]
                sums[:] = _subtree_sums(np.trim_zeros(leaves, "b"))
                continue
            slot_sizes = [*sizes[: n_slots - 1], sum(sizes[n_slots - 1 :])]
            sums[low : high + 1] = slot_sizes + [0] * (n_slots - len(slot_sizes))
            while low > 1:
                low, high = low // 2, high // 2
                for node in range(low, high + 1):
                    sums[node] = sums[2 * node] + sums[2 * node + 1]


@dataclass
class _Region:
    """A contiguous range of leaves affected by edits, and the new leaves that replace them."""

    first: int
    last: int
    begin: int
    end: int
    edits: list[Edit] = field(default_factory=list)
    leaves: list[str] = field(default_factory=list)


class _Revision:
    """An edited document and the regions that still need to be re-encoded."""

    def __init__(self, text: str, tree: SegmentTree, edits: Sequence[Edit]):
        accepted: list[Edit] = []
        for edit in sorted(edit for edit in edits if None not in edit):
            if (
                (accepted[-1].end if accepted else 0)
                <= edit.start
                <= edit.end
                <= len(text)
            ):
                accepted.append(edit)
        self.tree = tree
        self.regions = _find_affected_regions(tree, accepted)
        for region in self.regions:
            region.leaves = _LEAF_PATTERN.findall(
                _apply_text_edits(text, region.begin, region.end, region.edits)
            )
        self.text = _apply_text_edits(text, 0, len(text), accepted)
        self.n_applied = len(accepted)
        self.n_refused = len(edits) - len(accepted)
        self.n_encoded_chars = sum(
            len(leaf) for region in self.regions for leaf in region.leaves
        )


def _find_affected_regions(tree: SegmentTree, edits: Sequence[Edit]) -> list[_Region]:
    regions: list[_Region] = []
    for edit in edits:
        first, begin, _ = tree.leaf_at(edit.start - _BOUNDARY_CHARS)
        last, _, end = tree.leaf_at(edit.end - 1)
        if not regions or regions[-1].last < first:
            regions.append(_Region(first, last, begin, end))
        regions[-1].last, regions[-1].end = last, end
        regions[-1].edits.append(edit)
    return regions


def _apply_text_edits(text: str, begin: int, end: int, edits: Sequence[Edit]) -> str:
    parts = []
    for edit in edits:
        parts += [text[begin : edit.start], edit.replacement]
        begin = edit.end
    return "".join([*parts, text[begin:end]])


def _subtree_sums(leaves: list[int]) -> list[int]:
    width = 1 << max(len(leaves) - 1, 0).bit_length()
    sums = [0] * width + leaves + [0] * (width - len(leaves))
    for node in range(width - 1, 0, -1):
        sums[node] = sums[2 * node] + sums[2 * node + 1]
    return sums


def _count_tokens(
    groups: Sequence[Sequence[str]], vocabulary: Vocabulary
) -> list[list[int]]:
    leaves = pa.array([leaf for group in groups for leaf in group], pa.large_string())
    counts = iter(np.diff(encode_texts(leaves, vocabulary)[1]).tolist())
    return [[next(counts) for _ in group] for group in groups]


def _tree_columns(trees: Sequence[SegmentTree]) -> list[list]:
    return [
        [tree.n_tokens for tree in trees],
        [tree.chars for tree in trees],
        [tree.tokens for tree in trees],
    ]
