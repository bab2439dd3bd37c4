"""Helpers for reading a corpus and joining results back to its documents."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rillwork.plans.inspection import input_bytes
from rillwork.plans.skew import is_small_input
from rillwork.sources.tables import table_path

# A word is a run of characters other than ASCII whitespace.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"

_MAX_ID = 2**63 - 1
_BYTES_PER_CORE = 4 * 2**20


def read_corpus_table(
    spark: SparkSession, data_dir: str, name: str = "documents"
) -> DataFrame:
    """Read a corpus table with all its columns."""
    return spark.read.parquet(table_path(data_dir, name))


def text_or_empty() -> Column:
    """Return the `text` column with nulls replaced by the empty string."""
    return F.coalesce("text", F.lit(""))


def word_count() -> Column:
    """Count the words in the `text` column."""
    return F.regexp_count(text_or_empty(), F.lit(WORD_PATTERN)).cast("long")


def document_key() -> Column:
    """Return a key that distinguishes documents even when ids are duplicated or null.

    Keys sort by id, nulls last. Rows with the same id and text are duplicates of one document.
    """
    doc_id = F.coalesce(F.col("doc_id").cast("long"), F.lit(_MAX_ID))
    return F.struct(doc_id.alias("id"), F.hash("text").alias("version"))


DOCUMENT_KEY_TYPE = "struct<id bigint, version int>"


def repartition_small_input(df: DataFrame) -> DataFrame:
    """Repartition input that is worth parallelizing but too small for its scan to use all cores."""
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    if is_small_input(df) or input_bytes(df) >= parallelism * _BYTES_PER_CORE:
        return df
    return df.repartition(parallelism)


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any column of `df`."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name


def join_document_results(
    docs: DataFrame, results: DataFrame, name: str, how: str = "left"
) -> DataFrame:
    """Join `results` to `docs` on the `document` key, as a struct column called `name`.

    Results grow with the corpus, so they are never broadcast. A hash join avoids sorting the texts.
    """
    result_structs = results.select(F.struct("*").alias(name)).hint("shuffle_hash")
    return docs.join(result_structs, document_key() == F.col(name)["document"], how)


def drop_rejected_documents(docs: DataFrame, rejected: DataFrame) -> DataFrame:
    """Drop documents whose key appears in the `document` column of `rejected`."""
    return join_document_results(
        docs, rejected.select("document"), unique_column_name(docs, "rejected"), "anti"
    )
