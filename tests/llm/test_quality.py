"""Tests for text statistics against plain Python, and quality rules and classifier against labels."""

import random
import re
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from rillwork.llm.boosting import fit_forest
from rillwork.llm.corpus import read_corpus_table
from rillwork.llm.quality_classifier import (
    quality_features,
    quality_score,
    train_quality_model,
)
from rillwork.llm.quality_rules import drop_low_quality, judge_quality
from rillwork.llm.queries import learned_quality_scores, quality_verdicts
from rillwork.llm.robust_covariance import chi_square_quantile, fit_robust_covariance
from rillwork.llm.statistics import text_statistics
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_corpus,
    generate_prose,
    table,
    with_conflicting_columns,
    split_words,
)
from tests.support import assert_rows, collect_tuples

COUNT_COLUMNS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
LABEL_SCHEMA = "doc_id bigint, quality int"


def compute_expected_counts(text):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    duplicate_positions = {
        start + i
        for start, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for i in range(3)
    }
    symbols = re.findall("[#*$%&|<>]", text or "")
    return (
        len(words),
        len("".join(words)),
        len(symbols),
        len(lines) - len(set(lines)),
        len(duplicate_positions),
    )


def generate_navigation_text(seed):
    """Generate deliberately low-quality text that resembles a site navigation menu."""
    return generate_prose(seed, 200).replace(" ", " | ")


@pytest.fixture(scope="module")
def sample_labels(spark, sample_dir):
    return dict(
        collect_tuples(
            read_corpus_table(spark, sample_dir, "labels").select("doc_id", "quality")
        )
    )


def test_statistics_match_python_reference(spark):
    rng = random.Random(0)
    texts = [
        *EDGE_CASE_TEXTS,
        generate_prose(0, 150_000),
        "a a a",
        "a a a a",
        "x\n\n \n \nx\nx\r\n",
    ]
    texts += ["".join(rng.choices("ab  \n#", k=length)) for length in range(120)]
    stats_df = text_statistics(
        with_conflicting_columns(make_corpus(spark, texts)), "doc_id"
    )
    expected = [
        (doc_id, *compute_expected_counts(text)) for doc_id, text in enumerate(texts)
    ]
    assert_rows(stats_df.select("doc_id", *COUNT_COLUMNS), expected)


def test_chi_square_quantiles_match_reference_values():
    assert chi_square_quantile(0.975, 1) == pytest.approx(5.024, abs=1e-3)
    assert chi_square_quantile(0.999, 6) == pytest.approx(22.458, abs=1e-3)


def test_robust_covariance_tolerates_one_third_outliers(spark):
    rng = np.random.default_rng(0)
    covariance = np.array([[1.0, 0.8], [0.8, 1.0]])
    clean = rng.multivariate_normal([2, -1], covariance, 8000)
    contaminated = np.concatenate([clean, rng.normal([6, -5], 0.8, (4000, 2))])
    rows = [("clean", x) for x in clean.tolist()] + [
        ("spoilt", x) for x in contaminated.tolist()
    ]
    points_df = table(spark, rows, "population string, x array<double>")
    models = fit_robust_covariance(points_df, [0.01, 0.01], tolerance=0.002).collect()
    estimates = {model.population: np.linalg.inv(model.precision) for model in models}
    assert np.allclose([model.centre for model in models], [2, -1], atol=0.12)
    assert np.allclose(estimates["clean"], covariance, atol=0.12)
    assert np.allclose(
        estimates["spoilt"] / estimates["spoilt"][0, 0], covariance, atol=0.1
    )


def test_outliers_are_detected_per_source(wary_spark):
    rows = [(i, generate_prose(i, 200), "en", "news") for i in range(150)]
    rows += [(i, generate_navigation_text(i), "en", None) for i in range(150, 210)]
    rows += [
        (210, generate_prose(210, 200), "en", "tiny"),
        *[(None, generate_prose(211, 200), None, "tiny")] * 2,
    ]
    outliers = [
        (300, generate_navigation_text(0), "en", "news"),
        (301, generate_prose(301, 200), "en", None),
    ]
    outliers += [
        (302, generate_navigation_text(1), "en", "tiny"),
        (303, generate_navigation_text(2), None, "tiny"),
        (None, None, None, None),
    ]
    docs_df = with_conflicting_columns(make_corpus(wary_spark, rows + outliers))
    filtered_df = drop_low_quality(docs_df)
    assert filtered_df.columns == docs_df.columns
    assert_rows(filtered_df.select("doc_id", "text", "lang", "source"), rows)


def test_moderate_noise_is_rejected_only_in_clean_sources(spark):
    # The texts are synthetic, with noise added deliberately.
    def generate_hashtag_text(seed, n_tags):
        return generate_prose(seed, 600).replace(" ", " #", n_tags)

    def generate_repeated_line_text(seed, n_repeats):
        return generate_prose(seed, 3000).replace("\n", "\nMore\n", n_repeats)

    rows = [(i, generate_prose(i, 600), "en", "news") for i in range(100)]
    rows += [
        (i, generate_hashtag_text(i, i - 80), "en", "forum") for i in range(100, 200)
    ]
    rows += [
        (200, generate_hashtag_text(200, 3), "en", "news"),
        (201, generate_repeated_line_text(201, 2), "en", "news"),
    ]
    outliers = [
        (300, generate_hashtag_text(300, 70), "en", "news"),
        (301, generate_repeated_line_text(301, 40), "en", "news"),
    ]
    rejected_df = judge_quality(make_corpus(spark, rows + outliers)).where("NOT kept")
    assert_rows(
        rejected_df.select("doc_id", "base_failed"), [(300, False), (301, False)]
    )


def test_tiny_corpus_uses_only_base_rules(spark):
    words = split_words(generate_prose(0, 50))
    repeated_prefix = "la " * 50
    texts = [
        prefix + " ".join(words[start:])
        for prefix in ("", repeated_prefix)
        for start in (0, 1)
    ]
    verdicts_df = judge_quality(make_corpus(spark, [*texts, None, ""])).select(
        "doc_id", "kept", "distance"
    )
    assert_rows(verdicts_df, [(doc_id, doc_id in (0, 2), None) for doc_id in range(6)])


def test_empty_input_returns_no_verdicts_or_scores(spark):
    assert judge_quality(make_corpus(spark, [])).collect() == []
    features_df = quality_features(make_corpus(spark, []))
    model = train_quality_model(features_df, table(spark, [], LABEL_SCHEMA))
    assert features_df.select(quality_score(model)).collect() == []


def test_quality_rules_agree_with_labels(
    spark, sample_dir, sample_texts, sample_labels
):
    verdicts_df = quality_verdicts(spark, sample_dir)
    expected = [
        (doc_id, *compute_expected_counts(text))
        for doc_id, text in sample_texts.items()
    ]
    assert_rows(verdicts_df.select("doc_id", *COUNT_COLUMNS), expected)
    predictions = collect_tuples(
        verdicts_df.where("NOT base_failed").select("doc_id", "kept")
    )
    for label, min_recall in (0, 0.98), (1, 0.99):
        matches = [
            is_kept == label
            for doc_id, is_kept in predictions
            if sample_labels.get(doc_id) == label
        ]
        assert np.mean(matches) > min_recall


def test_boosting_learns_interaction_and_matches_reference_tree_traversal():
    rows = np.random.default_rng(0).normal(size=(6000, 4)).round(2)
    labels = ((rows[:, 0] > 0.3) ^ (rows[:, 2] > -0.2)).astype(float)
    forest = fit_forest(rows[:4000], labels[:4000])
    probabilities = forest.probabilities(rows[4000:])
    assert np.mean((probabilities > 0.5) == labels[4000:]) > 0.98

    def traverse_tree(row, features, thresholds, leaves):
        node = 0
        while node < len(features):
            node = 2 * node + (2 if row[features[node]] > thresholds[node] else 1)
        return leaves[node - len(features)]

    trees = list(zip(forest.features, forest.thresholds, forest.leaves))
    margins = [
        forest.base + sum(traverse_tree(row, *tree) for tree in trees)
        for row in rows[4000:4050]
    ]
    assert np.allclose(probabilities[:50], 1 / (1 + np.exp(-np.array(margins))))


def test_classifier_handles_edge_case_rows_and_labels(spark):
    texts = [
        generate_navigation_text(i) if i % 2 else generate_prose(i, 200)
        for i in range(60)
    ]
    rows = [
        *enumerate([*texts, *EDGE_CASE_TEXTS, generate_prose(0, 50_000)]),
        (None, texts[0]),
        (0, texts[0]),
    ]
    features_df = quality_features(with_conflicting_columns(make_corpus(spark, rows)))
    labels = [(doc_id, 1 - doc_id % 2) for doc_id in range(40)]
    labels += [(0, 1), (41, None), (None, 1), (43, 7), (999, 0)]
    model = train_quality_model(
        features_df, table(spark, labels, LABEL_SCHEMA), max_rows=30
    )
    scores = collect_tuples(features_df.select("doc_id", quality_score(model)))
    assert len(scores) == len(rows) and all(0 <= score <= 1 for _, score in scores)
    assert all(
        (score < 0.5) == doc_id % 2 for doc_id, score in scores if doc_id in range(60)
    )
    untrained_model = train_quality_model(features_df, table(spark, [], LABEL_SCHEMA))
    assert_rows(features_df.select(quality_score(untrained_model)).distinct(), [(0.5,)])


def test_predicts_holdout_labels_without_leakage(
    spark, sample_dir, sample_labels, tmp_path
):
    scores = collect_tuples(learned_quality_scores(spark, sample_dir))
    assert all(
        is_holdout == (zlib.crc32(b"%d" % doc_id) % 5 == 0)
        for doc_id, is_holdout, _, _ in scores
    )
    holdout = {
        doc_id: predicted
        for doc_id, is_holdout, _, predicted in scores
        if is_holdout and doc_id in sample_labels
    }
    assert (
        np.mean(
            [
                predicted == sample_labels[doc_id]
                for doc_id, predicted in holdout.items()
            ]
        )
        > 0.95
    )

    flipped_quality = F.abs(
        F.col("quality") - F.col("doc_id").isin(*holdout).cast("int")
    )
    labels_df = read_corpus_table(spark, sample_dir, "labels").withColumn(
        "quality", flipped_quality
    )
    labels_df.write.parquet(str(tmp_path / "labels.parquet"))
    docs_df = read_corpus_table(spark, sample_dir).select("doc_id", "text")
    docs_df.write.parquet(str(tmp_path / "documents.parquet"))
    assert_rows(learned_quality_scores(spark, str(tmp_path)), scores)
