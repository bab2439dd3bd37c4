"""Report queries, each applying one operator to a full table in a data directory."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rillwork.llm.bpe import decode, encode
from rillwork.llm.corpus import document_key, read_corpus_table, text_or_empty
from rillwork.llm.cutting import count_covered_bytes
from rillwork.llm.mixing import document_sizes, plan_source_mix
from rillwork.llm.near_duplicates import near_duplicate_groups
from rillwork.llm.neighbours import nearest_neighbours
from rillwork.llm.quality_classifier import (
    quality_features,
    quality_score,
    train_quality_model,
)
from rillwork.llm.quality_rules import judge_quality
from rillwork.llm.sentence_spans import remove_repeated_sentences
from rillwork.llm.sharding import shuffle_into_shards
from rillwork.llm.suffix_dedup import find_repeated_passages, remove_repeats
from rillwork.llm.vocabulary import Vocabulary

SHARDS = 40
RECORD_HEADER_BYTES = 16
QUERY_ID_STEP = 50
PASSAGE_WORDS = 51
FOLDS = 5
MIN_QUALITY_SCORE = 0.3


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shuffle documents into 40 shards balanced by row count, and return the shard assignments."""
    docs = read_corpus_table(spark, data_dir).select("doc_id", "text")
    return shuffle_into_shards(docs, SHARDS).select(
        "doc_id",
        (F.octet_length(text_or_empty()).cast("long") + RECORD_HEADER_BYTES).alias(
            "size"
        ),
        F.crc32(text_or_empty().cast("binary")).alias("text_crc32"),
        F.lit("rows").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def near_duplicate_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each document with the minimum id in its connected component of near duplicates."""
    groups = near_duplicate_groups(read_corpus_table(spark, data_dir))
    return groups.select("doc_id", "n_shingles", "component_id", "kept")


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each document with the base rules and outlier detection by language and source."""
    count_cols = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    results = judge_quality(read_corpus_table(spark, data_dir))
    return results.select("doc_id", *count_cols, "base_failed", "kept", "distance")


def source_mix_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mix sources using `assign_cyclic_weights`, and count the words used from each document."""
    sizes = document_sizes(read_corpus_table(spark, data_dir))
    mix = plan_source_mix(sizes, assign_cyclic_weights(sizes))
    join_key = F.struct("document", "source").alias("key")
    usage = mix.pieces.groupBy(join_key).agg(
        F.sum("length").alias("taken"), F.min("slot").alias("slot")
    )
    return (
        mix.documents.select("*", join_key)
        .join(usage, "key", "left")
        .selectExpr(
            "doc_id",
            "size",
            "source_size",
            "target",
            "coalesce(taken, 0) AS taken",
            "slot AS first_slot",
        )
    )


def texts_without_repeated_sentences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each text after removing sentence spans that occur earlier in the corpus."""
    return remove_repeated_sentences(read_corpus_table(spark, data_dir)).select(
        "doc_id",
        _removed_bytes().alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"),
        "text",
    )


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Search all embeddings for the five nearest neighbours of each id divisible by 50."""
    vectors = read_corpus_table(spark, data_dir, "embeddings")
    return nearest_neighbours(
        vectors, vectors.where(F.col("vec_id") % QUERY_ID_STEP == 0)
    )


def long_repeat_removals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove duplicate substrings of at least 400 bytes, and report per-document statistics.

    A duplicate passage of over 50 words may still be too short to remove, so `n_passage_bytes`
    counts the original bytes in such passages, whether or not they were removed.
    """
    docs = read_corpus_table(spark, data_dir)
    passages = find_repeated_passages(docs, PASSAGE_WORDS)
    deduplicated = remove_repeats(
        docs.select("doc_id", "text", document_key().alias("document"))
    )
    report = deduplicated.select(
        "document",
        "doc_id",
        (F.length("kept_bytes") + _removed_bytes()).alias("n_bytes"),
        _removed_bytes().alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"),
        F.sha2("kept_bytes", 256).alias("kept_sha256"),
    )
    return (
        report.join(passages.hint("shuffle_hash"), "document", "left")
        .withColumn("n_passage_bytes", F.coalesce(count_covered_bytes(), F.lit(0)))
        .drop("document", "ranges")
    )


def token_round_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode and decode each text, and return digests of the token ids and decoded bytes."""
    vocabulary = Vocabulary.load()
    encoded = encode(read_corpus_table(spark, data_dir), vocabulary, packed=True)
    return decode(encoded, vocabulary).select(
        "doc_id",
        "n_tokens",
        F.sha2("token_ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def learned_quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a quality model with a 20% holdout, then score all documents."""
    is_held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % FOLDS == 0
    features = quality_features(read_corpus_table(spark, data_dir))
    train_labels = read_corpus_table(spark, data_dir, "labels").where(~is_held_out)
    score = quality_score(train_quality_model(features, train_labels))
    scored = features.select(
        "doc_id", is_held_out.alias("held_out"), score.alias("score")
    )
    return scored.withColumn(
        "predicted", (F.col("score") >= MIN_QUALITY_SCORE).cast("int")
    )


def assign_cyclic_weights(df: DataFrame) -> DataFrame:
    """Assign weights 1, 2, 3, 1, ... to sources sorted by name, nulls last."""
    source_rank = F.row_number().over(Window.orderBy(F.asc_nulls_last("source")))
    return (
        df.select("source").distinct().withColumn("weight", (source_rank - 1) % 3 + 1)
    )


def _removed_bytes() -> Column:
    return F.expr("aggregate(removed, 0L, (total, own) -> total + own.end - own.start)")
