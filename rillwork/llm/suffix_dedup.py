"""Exact substring deduplication using a suffix index."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rillwork.llm.blocks import to_byte_strings, map_blocks
from rillwork.llm.corpus import DOCUMENT_KEY_TYPE, join_document_results
from rillwork.llm.cutting import remove_byte_ranges, group_ranges_by_document
from rillwork.llm.staging import (
    filter_multi_value_groups,
    shuffle_join,
    stored,
    stores_result,
)
from rillwork.llm.suffix_index import (
    STEM_KEYS,
    TextEncoder,
    SuffixIndex,
    select_document_suffixes,
)
from rillwork.llm.suffixes import find_repeated_extents
from rillwork.llm.word_codes import CODE_BYTES, to_text_ranges, word_codes
from rillwork.plans.scratch import create_scratch_folder

# Stems with more distinct contexts than this are treated as skewed and compared across tasks.
MAX_CONTEXTS = 20_000

_CONTEXTS_PER_CHUNK = 2000


def remove_repeats(
    docs: DataFrame, window: int = 400, batches: int = 3, words: int | None = None
) -> DataFrame:
    """Remove every byte covered by a `window`-byte substring that occurs more than once.

    All occurrences are removed, including overlapping ones and those within a single text. Matches
    never span documents. The corpus is added to a temporary `SuffixIndex` in `batches` batches;
    the batch count does not affect the result.

    If `words` is set, repeated sequences of that many words are also removed, regardless of byte
    length or whitespace. Both kinds of duplicate are detected on the original input.

    All rows are returned, as described in `remove_byte_ranges`. Null texts and texts shorter than
    a window are unchanged. Null ids are allowed. Rows with the same id and text count as one
    document, so they do not match each other. Texts are never truncated, and empty input produces
    empty output.
    """
    if batches < 1:
        raise ValueError("there must be at least one batch")
    if words is not None and words < 2:
        raise ValueError("a passage must have at least two words")
    ranges = _index_and_match(docs, window, batches)
    if words is not None:
        combined_ranges = ranges.union(_match_repeated_passages(docs, words, batches))
        ranges = group_ranges_by_document(
            combined_ranges.selectExpr("document", "inline(ranges)")
        )
    return remove_byte_ranges(docs, ranges)


def remove_indexed_repeats(
    docs: DataFrame, index: SuffixIndex, max_contexts: int = MAX_CONTEXTS
) -> DataFrame:
    """Remove repeated substrings using a persistent index that already covers the whole corpus."""
    return remove_byte_ranges(
        docs, stores_result(_find_repeated_ranges)(docs, index, max_contexts)
    )


def find_repeated_passages(docs: DataFrame, words: int) -> DataFrame:
    """Find every repeated sequence of `words` words without modifying the texts.

    These are the passages that `remove_repeats` removes when `words` is set, and edge cases are
    handled the same way. Returns one row per matching document, in the format of
    `group_ranges_by_document`.
    """
    if words < 2:
        raise ValueError("a passage must have at least two words")
    ranges = _match_repeated_passages(docs, words, batches=1)
    return group_ranges_by_document(ranges.selectExpr("document", "inline(ranges)"))


@stores_result
def _index_and_match(
    docs: DataFrame, window: int, batches: int, spell: TextEncoder | None = None
) -> DataFrame:
    spark = docs.sparkSession
    index = SuffixIndex(spark, create_scratch_folder(spark, "suffix-index"), window)
    suffixes = stored(select_document_suffixes(docs, window, spell))
    batch_id = F.pmod(F.xxhash64("document"), F.lit(batches))
    for batch in range(batches):
        index.add_suffixes(suffixes.where(batch_id == batch))
    return _find_repeated_ranges(docs, index, MAX_CONTEXTS, spell)


@stores_result
def _match_repeated_passages(docs: DataFrame, words: int, batches: int) -> DataFrame:
    """Find duplicates in the word-encoded texts and map them back to ranges in the originals."""
    encoded_ranges = _index_and_match(docs, words * CODE_BYTES, batches, word_codes)
    matched_docs = join_document_results(
        docs.select("doc_id", "text"), encoded_ranges, "found", "inner"
    )
    return map_blocks(
        matched_docs.select("found.document", "text", "found.ranges"),
        lambda keys, texts, ranges: (keys, to_text_ranges(texts, ranges)),
        encoded_ranges.schema.toNullable().simpleString(),
    )


def _find_repeated_ranges(
    docs: DataFrame,
    index: SuffixIndex,
    max_contexts: int,
    spell: TextEncoder | None = None,
) -> DataFrame:
    """Extend the index's stem matches to exact duplicate byte ranges."""
    matches = index.matches()
    context_keys = [*STEM_KEYS, "context"]
    location = F.struct("document", "start", "length", "lead")
    is_repeated = (F.min(location) < F.max(location)) | F.bool_or(
        F.expr("end - start > length")
    )
    contexts = matches.groupBy(*context_keys).agg(
        F.min(location).alias("first"), is_repeated.alias("recurs")
    )
    contexts = stored(contexts.select(*context_keys, "first.*", "recurs"))

    # A repeated context is a duplicate in full, so it is resolved without reading the text. Bytes
    # are fetched only for stems with multiple distinct contexts, found at the edges of duplicates.
    full_matches = shuffle_join(
        matches, contexts.where("recurs").select(*context_keys), context_keys
    )
    context_counts = stored(
        contexts.groupBy(*STEM_KEYS).agg(F.count("*").alias("crowd")).where("crowd > 1")
    )
    candidates = stored(
        _with_context_bytes(
            shuffle_join(contexts, context_counts, STEM_KEYS), docs, spell
        )
    )
    is_skewed = F.col("crowd") > max_contexts
    return group_ranges_by_document(
        full_matches.select("document", "start", "end")
        .union(_compare_sorted(candidates.where(~is_skewed), index.window))
        .union(_compare_by_window(candidates.where(is_skewed), index.window))
    )


def _with_context_bytes(
    contexts: DataFrame, docs: DataFrame, spell: TextEncoder | None
) -> DataFrame:
    context_list = F.collect_list(
        F.struct("stem", "context", "crowd", "start", "length", "lead")
    )
    contexts_by_doc = stored(
        contexts.groupBy("document").agg(context_list.alias("wanted"))
    )
    texts = join_document_results(
        docs.select("doc_id", "text"), contexts_by_doc, "request", "inner"
    )
    texts = texts.select("request.*", "text")
    if spell:
        texts = map_blocks(
            texts.dropDuplicates(["document"]),
            lambda keys, locations, raw_texts: (keys, locations, spell(raw_texts)),
            f"{contexts_by_doc.schema.toNullable().toDDL()}, text binary",
        )
    return (
        texts.selectExpr("document", "wanted", "CAST(text AS binary) AS bytes")
        .selectExpr("document", "inline(wanted)", "bytes")
        .withColumn("bytes", F.expr("substring(bytes, start + 1, length)"))
    )


def _compare_sorted(contexts: DataFrame, window: int) -> DataFrame:
    """Find duplicates from the common prefixes of sorted contexts, processing stems in chunks."""

    def compare_chunk(chunk: pa.Table) -> pa.Table:
        texts = to_byte_strings(chunk["bytes"].combine_chunks())
        row_indices, start_offsets, end_offsets = find_repeated_extents(
            texts, chunk["lead"].to_numpy(), window
        )
        context_starts = chunk["start"].to_numpy()[row_indices]
        bounds = [
            (context_starts + offsets).astype(np.int32)
            for offsets in (start_offsets, end_offsets)
        ]
        return pa.table(
            [chunk["document"].take(row_indices), *bounds], ["document", "start", "end"]
        )

    chunk_id = F.pmod("stem", F.lit(contexts.count() // _CONTEXTS_PER_CHUNK + 1))
    chunks = contexts.select(
        "document", "start", "lead", "bytes", chunk_id.alias("lot")
    ).groupBy("lot")
    return chunks.applyInArrow(
        compare_chunk, f"document {DOCUMENT_KEY_TYPE}, start int, end int"
    )


def _compare_by_window(contexts: DataFrame, window: int) -> DataFrame:
    """Find duplicates by grouping on window hashes, which spreads skewed stems across tasks."""
    windows = contexts.selectExpr(
        "*", f"explode(sequence(0, length - {window})) AS shift"
    )
    windows = windows.selectExpr(
        "document",
        "context",
        "start + shift AS start",
        f"unhex(md5(substring(bytes, shift + 1, {window}))) AS digest",
    )
    duplicates = filter_multi_value_groups(windows, ["digest"], "context")
    return duplicates.selectExpr("document", "start", f"start + {window} AS end")
