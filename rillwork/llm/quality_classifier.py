"""Document quality classifier using boosted trees trained only on text statistics."""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rillwork.llm.boosting import Forest, fit_forest
from rillwork.llm.staging import stores_result
from rillwork.llm.statistics import safe_ratio, text_statistics

_COUNT_FEATURES = ["n_words", "n_lines", "n_stops"]
_RATIO_FEATURES = [
    ("n_symbols", "word_chars"),
    ("n_repeat_words", "n_words"),
    ("n_dup_lines", "n_lines"),
    ("word_chars", "n_words"),
    ("n_words", "n_lines"),
    ("n_non_letters", "word_chars"),
    ("n_digits", "word_chars"),
    ("n_stops", "n_words"),
]


@stores_result
def quality_features(docs: DataFrame) -> DataFrame:
    """Materialize `doc_id` and `features` per row, so training and scoring share one text scan.

    Null or empty texts get all-zero features. Null and duplicate ids are preserved; other columns
    are ignored. Texts are never truncated, and empty input produces an empty result.
    """
    features = [
        *map(F.col, _COUNT_FEATURES),
        *(
            safe_ratio(numerator, denominator)
            for numerator, denominator in _RATIO_FEATURES
        ),
    ]
    return text_statistics(docs, "doc_id").select(
        "doc_id", F.array(*features).alias("features")
    )


def train_quality_model(
    features: DataFrame, labels: DataFrame, max_rows: int = 200_000, **options
) -> Forest:
    """Train a forest on `labels`, which has `doc_id` and a binary (0 or 1) `quality` column.

    Collects at most `max_rows` labelled documents to the driver, sampled by id hash. Labels that
    are non-binary, null or match no document are ignored, and examples are deduplicated per id.
    With no training examples, every score is 0.5. `options` are forwarded to `fit_forest`.
    """
    label = F.col("quality").cast("double")
    valid_labels = labels.select("doc_id", label.alias("label")).where(
        F.col("label").isin(0, 1)
    )
    examples = (
        features.select("doc_id", "features")
        .join(valid_labels.distinct(), "doc_id")
        .distinct()
    )
    sample = (
        examples.orderBy(F.xxhash64("doc_id"), *examples.columns)
        .limit(max_rows)
        .toArrow()
    )
    feature_matrix = _to_feature_matrix(sample["features"].combine_chunks())
    return fit_forest(feature_matrix, sample["label"].to_numpy(), **options)


def quality_score(model: Forest) -> Column:
    """Return the predicted probability of label 1 for the `features` column."""

    @F.arrow_udf("double")
    def score(features: pa.Array) -> pa.Array:
        return pa.array(model.probabilities(_to_feature_matrix(features)))

    return score("features")


def _to_feature_matrix(features: pa.Array) -> np.ndarray:
    return (
        features.flatten()
        .to_numpy()
        .reshape(-1, len(_COUNT_FEATURES) + len(_RATIO_FEATURES))
    )
