"""Corpus preprocessing pipeline: filter, deduplicate, mix and tokenize raw documents.

Each stage takes `(spark, docs, data_dir)` and processes the full output of the previous stage. All
but the last preserve their input columns, regardless of name. Texts are never truncated, and empty
input yields empty output. Null ids, languages and sources are treated as regular values. Rows with
the same id and text count as one document: they are kept or dropped together and sampled as a unit
during mixing.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rillwork.cli import main
from rillwork.functions.expressions import quoted
from rillwork.llm.bpe import encode
from rillwork.llm.corpus import WORD_PATTERN, read_corpus_table
from rillwork.llm.mixing import document_sizes, plan_source_mix, select_mixed_documents
from rillwork.llm.near_duplicates import drop_near_duplicates
from rillwork.llm.quality_rules import drop_low_quality
from rillwork.llm.queries import assign_cyclic_weights
from rillwork.llm.staging import stored, stores_result
from rillwork.llm.suffix_dedup import remove_repeats
from rillwork.llm.vocabulary import Vocabulary

# Maximum consecutive words that documents may share. In prose this is well under 400 bytes.
MAX_SHARED_WORDS = 50


def keep_good_documents(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Drop documents that fail the quality rules, including those with null or empty text."""
    return drop_low_quality(docs)


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Keep the smallest id per near-duplicate cluster, plus all rows with no id or no words."""
    return drop_near_duplicates(docs)


def cut_long_repeats(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Remove duplicate substrings of at least 400 bytes and duplicate passages of over 50 words.

    Documents that lose all their words are dropped, and `n_chars` is recomputed for modified text.
    Null and empty texts pass through unchanged.
    """
    metadata = F.struct(*map(quoted, docs.drop("text").columns)).alias("others")
    deduped = remove_repeats(
        docs.select("doc_id", "text", metadata), words=MAX_SHARED_WORDS + 1
    )
    is_unchanged = F.size("removed") == 0
    columns = {name: F.col(f"others.{quoted(name)}") for name in docs.columns}
    columns["text"] = F.col("text")
    if "n_chars" in columns:
        columns["n_chars"] = F.when(is_unchanged, columns["n_chars"]).otherwise(
            F.length("text")
        )
    filtered = deduped.where(is_unchanged | F.col("text").rlike(WORD_PATTERN))
    return filtered.select(*(column.alias(name) for name, column in columns.items()))


def mix_to_weights(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Upsample or downsample each source to its target weight and interleave the documents.

    Texts with no words, including null texts, are never sampled.
    """
    sizes = document_sizes(docs)
    return select_mixed_documents(
        docs, plan_source_mix(sizes, assign_cyclic_weights(sizes))
    )


def encode_to_tokens(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Return `doc_id`, `n_tokens` and `token_ids` per row. Null text yields no tokens."""
    return encode(docs, Vocabulary.load())


STAGES = [
    ("quality_rules", keep_good_documents),
    ("near_dedup", keep_one_of_each_group),
    ("suffix_dedup", cut_long_repeats),
    ("mixing", mix_to_weights),
    ("bpe", encode_to_tokens),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run all stages on the `documents` table, materializing intermediate results as Parquet."""
    return _apply_stages(read_corpus_table(spark, data_dir), data_dir)


@stores_result
def _apply_stages(docs: DataFrame, data_dir: str) -> DataFrame:
    *upstream_stages, final_stage = (stage for _, stage in STAGES)
    for stage in upstream_stages:
        docs = stored(stage(docs.sparkSession, docs, data_dir))
    return final_stage(docs.sparkSession, docs, data_dir)


if __name__ == "__main__":
    main(functions=[run])
