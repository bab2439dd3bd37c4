"""Deduplicate sentence spans across a corpus, keeping the first occurrence."""

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_128_digest

from rillwork.llm.blocks import to_byte_strings, map_blocks
from rillwork.llm.corpus import DOCUMENT_KEY_TYPE, document_key, repartition_small_input
from rillwork.llm.cutting import remove_byte_ranges, group_ranges_by_document
from rillwork.llm.staging import shuffle_join, stored, stores_result

# A sentence ends at a newline, at terminal punctuation followed by optional closing quotes or
# brackets and then whitespace, or at CJK terminal punctuation. It includes its trailing whitespace.
_SENTENCE_END = re.compile(
    "|".join(
        [
            r"\n\s*",
            *(rf"""\{terminator}["')\]]*\s+""" for terminator in ".!?"),
            *(rf"{terminator}\s*" for terminator in "。！？"),
        ]
    ).encode()
)


def remove_repeated_sentences(
    docs: DataFrame, span_sentences: int = 3, long_bytes: int = 200, min_bytes: int = 1
) -> DataFrame:
    """Remove duplicate sentence spans, keeping the first occurrence in the corpus.

    A span is any `span_sentences` consecutive sentences, or fewer if they total at least
    `long_bytes`. Spans must match exactly, ignoring whitespace between sentences. Occurrences are
    ordered by `doc_id` (nulls last) and then by offset, so duplicates within a document are also
    removed. Duplicates of any length are removed unless the caller increases `min_bytes`.

    All rows are returned, as described in `remove_byte_ranges`. Null and empty texts are unchanged.
    Rows with the same id and text count as one document and get the same result. Texts are never
    truncated, and empty input produces empty output.
    """
    if span_sentences < 1:
        raise ValueError("a span needs at least one sentence")
    return remove_byte_ranges(
        docs, _find_duplicate_ranges(docs, span_sentences, long_bytes), min_bytes
    )


@stores_result
def _find_duplicate_ranges(
    docs: DataFrame, span_sentences: int, long_bytes: int
) -> DataFrame:
    spans = stored(_hash_spans(docs, span_sentences, long_bytes))
    # Count by half of each hash first, so the one shuffle over all spans carries no positions.
    duplicate_hashes = stored(
        spans.groupBy("high").count().where("count > 1").select("high")
    )
    candidates = stored(shuffle_join(spans, duplicate_hashes, ["high"]))
    location = F.struct("document", "start")
    first_occurrences = stored(
        candidates.groupBy("high", "low").agg(F.min(location).alias("first"))
    )
    duplicates = shuffle_join(candidates, first_occurrences, ["high", "low"]).where(
        location > F.col("first")
    )
    return group_ranges_by_document(duplicates)


def _hash_spans(docs: DataFrame, span_sentences: int, long_bytes: int) -> DataFrame:
    def hash_block(keys: pa.Array, texts: pa.Array) -> list:
        spans_by_doc = [
            list(_iter_spans(text, span_sentences, long_bytes))
            for text in to_byte_strings(texts)
        ]
        spans = [span for doc_spans in spans_by_doc for span in doc_spans]
        doc_indices = np.repeat(
            np.arange(len(spans_by_doc)), [len(doc_spans) for doc_spans in spans_by_doc]
        )
        hash_halves = np.frombuffer(
            b"".join([span[2] for span in spans]), "<i8"
        ).reshape(-1, 2)
        starts = [span[0] for span in spans]
        ends = [span[1] for span in spans]
        return [
            keys.take(doc_indices),
            starts,
            ends,
            hash_halves[:, 0],
            hash_halves[:, 1],
        ]

    keyed_docs = repartition_small_input(
        docs.select(document_key().alias("document"), "text")
    )
    schema = (
        f"document {DOCUMENT_KEY_TYPE}, start int, end int, high bigint, low bigint"
    )
    return map_blocks(keyed_docs, hash_block, schema, block_bytes=2**20)


def _iter_spans(
    text: bytes, span_sentences: int, long_bytes: int
) -> Iterator[tuple[int, int, bytes]]:
    """Yield the start offset, end offset and hash of each span in a text."""
    first_offset = len(text) - len(text.lstrip())
    boundaries = [
        first_offset,
        *(match.end() for match in _SENTENCE_END.finditer(text, first_offset)),
    ]
    if boundaries[-1] < len(text):
        boundaries.append(len(text))
    sentences = [
        text[start:end].rstrip() for start, end in zip(boundaries, boundaries[1:])
    ]
    spans = sentences
    for n_sentences in range(1, span_sentences + 1):
        min_length = 0 if n_sentences == span_sentences else long_bytes
        for span, start, end in zip(spans, boundaries, boundaries[n_sentences:]):
            if len(span) >= min_length:
                yield start, end, xxh3_128_digest(span)
        if n_sentences < span_sentences:
            spans = list(map(b"\n".join, zip(spans, sentences[n_sentences:])))
