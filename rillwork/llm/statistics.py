"""Counts that describe a text, in built-in functions only."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rillwork.llm.corpus import WORD_PATTERN, repartition_small_input, text_or_empty

# The characters that mark up or decorate a text rather than say something.
SYMBOL = "[#*$%&|<>]"

_LETTERS_AND_SPACES = r"[\x20\x09-\x0D\p{L}\p{M}]+"


def text_statistics(docs: DataFrame, *carried: Column | str) -> DataFrame:
    """Return the `carried` columns and these counts of each whole text, all 0 for a null one.

    `n_words`; `word_chars`, the code points in words; `n_non_letters`, `n_symbols`, `n_digits`
    and `n_stops` (. ! ?) among those; `n_lines` with a word; `n_dup_lines` that equal an earlier
    one; and `n_repeat_words` in three-word windows that occur more than once in the text.
    """
    text = F.col("text")
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD_PATTERN))
    # Each step's arrays are read several times by the next, which keeps the optimizer from
    # moving their computation into a lambda, where it would run once per word.
    texts = docs.select(
        F.struct(*carried).alias("carried"), text_or_empty().alias("text")
    )
    parts = repartition_small_input(texts).select(
        "carried",
        F.regexp_extract_all(text, F.lit(WORD_PATTERN), 0).alias("words"),
        F.regexp_replace(text, _LETTERS_AND_SPACES, "").alias("marks"),
        lines.alias("lines"),
    )
    counts = {
        "n_words": F.size("words"),
        "word_chars": F.length(F.concat_ws("", "words")),
        "n_non_letters": F.length("marks"),
        "n_symbols": F.regexp_count("marks", F.lit(SYMBOL)),
        "n_digits": F.regexp_count("marks", F.lit(r"\p{N}")),
        "n_stops": F.regexp_count("marks", F.lit("[.!?]")),
        "n_lines": F.size("lines"),
        "n_dup_lines": F.size("lines") - F.size(F.array_distinct("lines")),
        "n_repeat_words": _count_words_in_repeats(F.col("windows")),
    }
    return parts.withColumn("windows", _sorted_trigrams(F.col("words"))).select(
        "carried.*", *(count.cast("long").alias(name) for name, count in counts.items())
    )


def safe_ratio(part: str, whole: str) -> Column:
    """Divide one count by another, taking 0 of 0 as 0."""
    return F.col(part) / F.greatest(whole, F.lit(1))


def _sorted_trigrams(words: Column) -> Column:
    """Sort the three-word windows. The last two end in nulls, and so equal no other."""
    count = F.size(words)
    windows = F.arrays_zip(
        words.alias("first"),
        F.slice(words, 2, count).alias("second"),
        F.slice(words, 3, count).alias("third"),
        F.sequence(F.lit(1), count).alias("at"),
    )
    return F.sort_array(windows)


def _count_words_in_repeats(windows: Column) -> Column:
    def same(window: Column, other: Column) -> Column:
        return (
            (window["third"] == other["third"])
            & (window["second"] == other["second"])
            & (window["first"] == other["first"])
        )

    def has_twin(window: Column, index: Column) -> Column:
        return same(window, F.get(windows, index - 1)) | same(
            window, F.get(windows, index + 1)
        )

    covered = F.transform(
        F.filter(windows, has_twin), lambda w: F.sequence(w["at"], w["at"] + 2)
    )
    return F.size(F.array_distinct(F.flatten(covered)))
