"""Rejecting documents whose statistics are far from those of their language and source.

Built-in functions only: no row passes through Python.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rillwork.llm.corpus import document_key, drop_rejected_documents
from rillwork.llm.robust_covariance import (
    RESOLUTION,
    chi_square_quantile,
    fit_robust_covariance,
    reweight,
    with_distance,
)
from rillwork.llm.staging import stored, stores_result
from rillwork.llm.statistics import safe_ratio, text_statistics
from rillwork.plans.joins import lookup_join

# A repeat is two windows of three words.
_WORDS_PER_REPEAT = 6


@stores_result
def judge_quality(
    docs: DataFrame,
    min_words: int = 50,
    max_repeat_percent: int = 50,
    tail_probability: float = 1e-5,
    min_population: int = 50,
) -> DataFrame:
    """Return each row's `doc_id`, `document` key, text statistics and verdict.

    `base_failed` marks texts with fewer than `min_words`, null and empty ones included, or with
    more than `max_repeat_percent` of their words in repeats. The others of each `lang` and
    `source` (null is a value like any other) give a reweighted minimum covariance determinant
    estimate. A row is `kept` if it passed the base rules and its Mahalanobis `distance` from that
    estimate is not in the last `tail_probability` of a normal population. The distance allows for
    the text's own sampling error: one repeated line in three says less than thirty in ninety.

    A pair with fewer than `min_population` such rows is judged by its whole language, or failing
    that by the corpus. If even the corpus has fewer, the distance is null and the base rules decide
    alone. Repeated rows each count and get equal verdicts; other columns are ignored. Texts of any
    length are taken whole, and an empty table gives an empty result.
    """
    carried = ["doc_id", "lang", "source", document_key().alias("document")]
    features, errors = zip(*_features_with_errors())
    size = len(features)
    is_repetitive = 100 * F.col("n_repeat_words") > max_repeat_percent * F.col(
        "n_words"
    )
    measured = stored(text_statistics(docs, *carried)).withColumns(
        {
            "base_failed": (F.col("n_words") < min_words) | is_repetitive,
            "x": F.array(*features),
            "error": F.array(*errors),
            "own": _population_key("lang", "source"),
        }
    )

    passed = measured.where(~F.col("base_failed"))
    nested = F.array("own", _population_key("lang"), _population_key())
    populations = F.posexplode(nested).alias("breadth", "population")
    members = passed.select("own", "x", "error", populations)
    chosen = stored(_select_narrowest_populations(members, min_population))
    points = lookup_join(
        members, chosen.select("population").distinct(), ["population"]
    )
    limit = chi_square_quantile(1 - tail_probability, size) ** 0.5
    tightest = fit_robust_covariance(points, [RESOLUTION] * size)
    models = stored(reweight(points, tightest, size, limit))

    judged = lookup_join(measured, chosen, ["own"], "left")
    judged = lookup_join(judged, models, ["population"], "left")
    is_outlier = F.coalesce(F.col("distance") > limit, F.lit(False))
    return (
        with_distance(judged, size)
        .withColumn("kept", ~F.col("base_failed") & ~is_outlier)
        .drop("x", "error", "own", *models.columns)
    )


def drop_low_quality(docs: DataFrame, **options) -> DataFrame:
    """Return the rows that `judge_quality` keeps, with all their columns."""
    return drop_rejected_documents(
        docs, judge_quality(docs, **options).where(~F.col("kept"))
    )


def _features_with_errors() -> list[tuple[Column, Column]]:
    """List the statistics, made roughly symmetric, each with its standard error in the text.

    Counts are taken to follow Poisson's law. The logarithm of a count n then errs by 1 / sqrt(n),
    and the root of a share of n draws by half of that. Non-letters come as whole numbers and
    addresses, so their draws are words.
    """

    def error(draws: Column) -> Column:
        return 1 / F.sqrt(F.greatest(draws, F.lit(1)))

    chars = F.col("word_chars")
    words = F.col("n_words")
    lines = F.col("n_lines")
    return [
        (F.log1p(safe_ratio("word_chars", "n_words")), error(chars)),
        (F.log1p(safe_ratio("n_words", "n_lines")), error(lines)),
        (F.sqrt(safe_ratio("n_symbols", "word_chars")), error(chars) / 2),
        (F.sqrt(safe_ratio("n_non_letters", "word_chars")), error(words) / 2),
        (F.sqrt(safe_ratio("n_dup_lines", "n_lines")), error(lines) / 2),
        (
            F.sqrt(safe_ratio("n_repeat_words", "n_words")),
            error(words / _WORDS_PER_REPEAT) / 2,
        ),
    ]


def _population_key(*columns: str) -> Column:
    return F.to_json(F.array(*columns).cast("array<string>"))


def _select_narrowest_populations(members: DataFrame, min_population: int) -> DataFrame:
    """Name, for each language and source, the narrowest population that is large enough."""
    shares = members.groupBy("own", "breadth", "population").count()
    sizes = shares.groupBy("population").agg(F.sum("count").alias("size"))
    large = shares.join(sizes.where(F.col("size") >= min_population), "population")
    return large.groupBy("own").agg(
        F.min_by("population", "breadth").alias("population")
    )
