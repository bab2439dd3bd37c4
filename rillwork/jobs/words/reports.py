"""Batch word count reports."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rillwork.functions.times import utc_date
from rillwork.jobs.words.streams import WINDOW
from rillwork.operators.transforms import tokenize
from rillwork.operators.windows import window_word_counts
from rillwork.sources.bounded import register_temp_view
from rillwork.sources.tables import read_table

TOP_N = 3

# With this many counters, the frequent-items sketch's error is below 0.04% of the total count. The
# 0.15% reporting threshold therefore includes every word with a share of at least 0.2% and excludes
# every word below 0.1%. Fewer than 1,000 words can reach the threshold.
SKETCH_COUNTERS = 10_000
REPORTED_SHARE = 0.0015
MAX_REPORTED = 1000
MERGE_GROUPS = 1024


def line_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per word, with its position in the line."""
    return tokenize(read_table(spark, data_dir, "text_lines")).select(
        "line_id", "word_no", "word"
    )


def window_top_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the three most frequent non-empty words in each 5-second window."""
    counts = window_word_counts(
        read_table(spark, data_dir, "text_lines"), "received_at", WINDOW
    )
    counts = counts.where("word <> ''").withColumn(
        "window_start", F.col("window.start")
    )
    # Spark pushes the rank limit down into each task, ahead of the shuffle by window.
    rank_window = Window.partitionBy("window_start").orderBy(
        F.desc("occurrences"), "word"
    )
    ranked = counts.withColumn("place", F.row_number().over(rank_window))
    top_words = ranked.where(F.col("place") <= TOP_N)
    return top_words.select("window_start", "place", "word", "occurrences")


def word_filter_union(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the left feed's words that start with a capital F with the entire right feed."""
    tallies = read_table(spark, data_dir, "word_tallies")

    def register_feed_view(side: str) -> DataFrame:
        feed_df = tallies.where(F.col("feed") == side).drop("feed")
        return register_temp_view(feed_df, f"{side}_word_feed", ["tally", "word"])

    return (
        register_feed_view("left")
        .where(F.col("word").like("F%"))
        .union(register_feed_view("right"))
    )


def word_tallies_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each word's count in the text, the sum of its reported tallies, and their total."""
    words = tokenize(read_table(spark, data_dir, "text_lines"))
    tallies = read_table(spark, data_dir, "word_tallies").where("word IS NOT NULL")
    combined = words.selectExpr("word", "1 AS in_text", "0 AS tally").union(
        tallies.selectExpr("word", "0", "coalesce(tally, 0)")
    )
    sums = combined.groupBy("word").agg(
        F.sum("in_text").alias("from_text"), F.sum("tally").alias("from_tallies")
    )
    return sums.withColumn("total", F.col("from_text") + F.col("from_tallies"))


def approx_frequent_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each day's frequent words, shuffling fixed-size sketches, not the vocabulary."""
    # Merge in two stages so that no single task receives every other task's sketches.
    split_hash = F.hash("_metadata.file_path", "_metadata.file_block_start")
    lines = read_table(spark, data_dir, "text_lines").withColumns(
        {
            "line_date": utc_date("received_at"),
            "merge_group": F.pmod(split_hash, F.lit(MERGE_GROUPS)),
        }
    )
    words = tokenize(lines).where("word <> ''")
    sketches = words.groupBy("line_date", "merge_group").agg(
        F.expr(f"approx_top_k_accumulate(word, {SKETCH_COUNTERS}) AS sketch"),
        F.count("*").alias("words"),
    )
    combine_expr = f"approx_top_k_combine(sketch, {SKETCH_COUNTERS})"
    daily_top_k = sketches.groupBy("line_date").agg(
        F.expr(f"approx_top_k_estimate({combine_expr}, {MAX_REPORTED}) AS heaviest"),
        F.sum("words").alias("total_words"),
    )
    estimates = daily_top_k.select(
        "line_date", F.inline("heaviest").alias("word", "estimate"), "total_words"
    )
    return estimates.where(F.col("estimate") >= F.col("total_words") * REPORTED_SHARE)
