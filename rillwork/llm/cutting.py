"""Helpers for removing byte ranges from document text."""

from collections.abc import Iterable

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from rillwork.llm.blocks import to_byte_strings, limit_arrow_batches
from rillwork.llm.corpus import join_document_results, text_or_empty, unique_column_name

_RANGES_TYPE = "array<struct<start int, end int>>"


def group_ranges_by_document(ranges: DataFrame) -> DataFrame:
    """Collect each document's distinct `start` and `end` pairs into a sorted `ranges` array."""
    sorted_ranges = F.sort_array(F.collect_set(F.struct("start", "end")))
    return ranges.groupBy("document").agg(sorted_ranges.alias("ranges"))


def count_covered_bytes() -> Column:
    """Count the bytes covered by a document's sorted `ranges`, without double-counting overlaps."""

    def add_range(acc: Column, byte_range: Column) -> Column:
        max_end = F.greatest(acc["reach"], byte_range["end"])
        added_bytes = max_end - F.greatest(acc["reach"], byte_range["start"])
        return F.struct(
            (acc["total"] + added_bytes).alias("total"), max_end.alias("reach")
        )

    return F.aggregate("ranges", F.expr("struct(0L AS total, 0 AS reach)"), add_range)[
        "total"
    ]


def remove_byte_ranges(
    docs: DataFrame, ranges: DataFrame, min_bytes: int = 1
) -> DataFrame:
    """Remove the ranges listed by `group_ranges_by_document` from `text`, keeping other columns.

    Overlapping or adjacent ranges are merged, and merged ranges shorter than `min_bytes` are not
    removed. Adds `removed`, the merged ranges, and `kept_bytes`, the exact remaining bytes,
    overwriting input columns with those names. `text` also drops any partial character left at a
    range boundary. Null text stays null.
    """
    limit_arrow_batches(docs.sparkSession)
    result_type = StructType.fromDDL(
        f"removed {_RANGES_TYPE}, kept_bytes binary, text string"
    )
    arrow_type = to_arrow_type(result_type)

    def remove_ranges(text: bytes, doc_ranges: list[dict]) -> tuple:
        removed = [
            (start, end)
            for start, end in _merge_ranges(doc_ranges)
            if end - start >= min_bytes
        ]
        offsets = [0, *(offset for pair in removed for offset in pair), len(text)]
        segments = [text[start:end] for start, end in zip(offsets[::2], offsets[1::2])]
        return (
            removed,
            b"".join(segments),
            "".join(s.decode(errors="ignore") for s in segments),
        )

    @F.arrow_udf(result_type)
    def remove_ranges_udf(texts: pa.Array, range_lists: pa.Array) -> pa.Array:
        rows = zip(to_byte_strings(texts), range_lists)
        results = [
            remove_ranges(text, doc_ranges.as_py()) if doc_ranges.is_valid else None
            for text, doc_ranges in rows
        ]
        return pa.array(results, arrow_type)

    temp_name = unique_column_name(docs, "cut")
    temp_col = F.col(temp_name)
    # Pass null for texts with no ranges to remove, so they are not serialized to Python.
    udf_result = remove_ranges_udf(
        F.when(temp_col.isNotNull(), F.col("text")), temp_col["ranges"]
    )
    output_columns = {
        "removed": F.coalesce(temp_col["removed"], F.array().cast(_RANGES_TYPE)),
        "kept_bytes": F.coalesce(
            temp_col["kept_bytes"], text_or_empty().cast("binary")
        ),
        "text": F.coalesce(temp_col["text"], "text"),
    }
    joined_df = join_document_results(docs, ranges, temp_name)
    return (
        joined_df.withColumn(temp_name, udf_result)
        .withColumns(output_columns)
        .drop(temp_name)
    )


def _merge_ranges(ranges: Iterable[dict]) -> list[list[int]]:
    merged: list[list[int]] = []
    for byte_range in ranges:
        if merged and byte_range["start"] <= merged[-1][1]:
            merged[-1][1] = max(merged[-1][1], byte_range["end"])
        else:
            merged.append([byte_range["start"], byte_range["end"]])
    return merged
