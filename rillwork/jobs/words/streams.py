"""Streaming word counts. Partial aggregation before the shuffle avoids skew from frequent words."""

from datetime import timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rillwork.functions.text import format_tuple
from rillwork.operators.transforms import tokenize
from rillwork.operators.windows import format_interval, window_word_counts
from rillwork.sinks import Target, open_store
from rillwork.sinks.store import Store, Table, Write
from rillwork.sources.streams import open_lines, open_stream
from rillwork.sources.tables import Source, read_table
from rillwork.streaming.job import StreamJob
from rillwork.streaming.replay import Replay
from rillwork.streaming.state import State
from rillwork.streaming.windows import unclosed_counts

WINDOW = timedelta(seconds=5)

WINDOW_COUNTS = Table(
    "window_counts",
    "window_start timestamp, window_end timestamp, word string, occurrences bigint, printed string",
    key=["window_start", "word"],
)
WORD_COUNTS = Table("word_counts", "word string, occurrences bigint", key=["word"])
PRINTED_COUNTS = Table("printed_counts", "printed string", text=True)


def count_words_per_window(
    spark: SparkSession,
    source: Source,
    output: Target,
    progress: str,
    window: timedelta = WINDOW,
    close_after: timedelta | None = None,
) -> StreamJob:
    """Count words per `received_at` window, and print each count once as `(word,3)`.

    Lines may arrive out of order. The table is updated every batch, and counts are printed when
    the input ends. If set, `close_after` is the watermark delay: each window is instead written and
    printed once the watermark passes it, and lines that arrive for it later are dropped.
    """
    store = open_store(spark, output)
    lines = open_stream(spark, source, "text_lines", in_any_order=close_after is None)
    if close_after is None:
        counts = _flatten_window_counts(
            window_word_counts(lines, "received_at", window)
        )
        return _build_upsert_job(counts, WINDOW_COUNTS, store, progress)
    lines = lines.withWatermark("received_at", format_interval(close_after))
    return _build_closed_window_job(
        window_word_counts(lines, "received_at", window), store, progress
    )


def count_words_by_wall_clock(
    spark: SparkSession,
    source: Source,
    output: Target,
    progress: str,
    window: timedelta = WINDOW,
    plain_text: bool = False,
) -> StreamJob:
    """Count words in processing-time windows, for lines that have no event time.

    With `plain_text`, the source is a directory of text files or a socket instead of a table.
    """
    if plain_text:
        lines = open_lines(spark, source)
    else:
        lines = open_stream(spark, source, "text_lines", in_any_order=True)
    lines = lines.select("line_text", F.now().alias("clock")).withWatermark(
        "clock", "0 seconds"
    )
    return _build_closed_window_job(
        window_word_counts(lines, "clock", window), open_store(spark, output), progress
    )


def count_words_in_text_files(
    spark: SparkSession, source: Source, output: Target, progress: str
) -> StreamJob:
    """Maintain word counts over a directory of text files, and print them when the input ends."""
    words = tokenize(open_lines(spark, source))
    counts = words.groupBy("word").agg(F.count("*").alias("occurrences"))
    return _build_upsert_job(counts, WORD_COUNTS, open_store(spark, output), progress)


def window_word_count_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return word counts per 5-second window, replaying lines out of order and across a restart."""
    replay = Replay(read_table(spark, data_dir, "text_lines"))
    return replay.run(count_words_per_window(spark, *replay.locations)).read(
        WINDOW_COUNTS
    )


def word_count_wall_clock_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each word's total count across all processing-time windows."""
    replay = Replay(read_table(spark, data_dir, "text_lines"))
    counts = replay.run(count_words_by_wall_clock(spark, *replay.locations)).read(
        WINDOW_COUNTS
    )
    return counts.groupBy("word").agg(F.sum("occurrences").alias("occurrences"))


def _with_printed_column(counts: DataFrame) -> DataFrame:
    return counts.withColumn("printed", format_tuple("word", "occurrences"))


def _flatten_window_counts(counts: DataFrame) -> DataFrame:
    bounds = ["window.start AS window_start", "window.end AS window_end"]
    return _with_printed_column(counts.selectExpr(*bounds, "word", "occurrences"))


def _build_upsert_job(
    counts: DataFrame, table: Table, store: Store, progress: str
) -> StreamJob:
    """Build a job that upserts each batch's updated counts and prints all counts at end of input."""

    def process_batch(updated_df: DataFrame, state: State) -> list[Write]:
        if state.input_ended:
            return [PRINTED_COUNTS.append(_with_printed_column(store.read(table)))]
        state.hold_output()
        return [table.upsert(updated_df)]

    return StreamJob(
        counts,
        process_batch,
        store,
        progress,
        output_mode="update",
        stateful_source=True,
    )


def _build_closed_window_job(
    counts: DataFrame, store: Store, progress: str
) -> StreamJob:
    """Build a job that writes and prints each window when the watermark passes it or input ends."""

    def process_batch(closed_df: DataFrame, _: State) -> list[Write]:
        return [
            WINDOW_COUNTS.append(_flatten_window_counts(closed_df)),
            PRINTED_COUNTS.append(_with_printed_column(closed_df)),
        ]

    get_open_counts = partial(unclosed_counts, name="occurrences")
    return StreamJob(
        counts,
        process_batch,
        store,
        progress,
        stateful_source=True,
        held_back=get_open_counts,
    )
