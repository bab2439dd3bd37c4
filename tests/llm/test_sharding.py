"""Tests that shuffling produces exact shard sizes and a uniformly random row order."""

import math
import zlib
from collections import Counter

import numpy as np
import pytest

from rillwork.llm.queries import document_shards
from rillwork.llm.sharding import (
    draw_without_replacement,
    sample_transfer_counts,
    shuffle_into_shards,
    write_shards,
)
from tests.llm.corpora import (
    CONFLICTING_COLUMNS,
    EDGE_CASE_TEXTS,
    make_corpus,
    generate_prose,
    with_conflicting_columns,
)
from tests.support import assert_rows, collect_tuples


def compute_expected_shard_positions(n_rows, n_shards):
    return [(i % n_shards, i // n_shards) for i in range(n_rows)]


def test_draws_follow_hypergeometric_distribution():
    rng = np.random.default_rng(0)
    population = np.array([3, 5, 2])
    n_trials = 20_000
    observed = Counter(
        tuple(draw_without_replacement(rng, population, 4)) for _ in range(n_trials)
    )
    for counts, frequency in observed.items():
        probability = math.prod(map(math.comb, population, counts)) / math.comb(10, 4)
        assert abs(frequency - n_trials * probability) < 4 * math.sqrt(
            n_trials * probability
        )


def test_per_sender_transfer_counts_are_consistent_for_a_trillion_rows():
    sizes = np.array([4, 1, 0, 2, 3]) * 10**11
    capacities = np.array([5, 3, 2]) * 10**11
    matrix = np.stack(
        [sample_transfer_counts(sizes, capacities, sender, 7) for sender in range(5)]
    )
    assert (matrix.sum(axis=1) == sizes).all() and (
        matrix.sum(axis=0) == capacities
    ).all()
    assert np.allclose(matrix, np.outer(sizes / 10**12, capacities), rtol=1e-3)


@pytest.mark.parametrize("shards, partitions", [(1, 5), (3, 20), (40, 2)])
def test_slots_are_contiguous_and_uncorrelated_with_input_order(
    spark, shards, partitions
):
    sharded_df = shuffle_into_shards(
        spark.range(0, 10_007, 1, partitions), shards, seed=3
    )
    assert_rows(
        sharded_df.select("shard", "slot"),
        compute_expected_shard_positions(10_007, shards),
    )
    order = np.array(
        [row[0] for row in sorted(collect_tuples(sharded_df), key=lambda row: row[1:])]
    )
    assert sorted(order) == list(range(10_007))
    assert abs(np.corrcoef(order, np.arange(len(order)))[0, 1]) < 0.04
    assert abs(np.corrcoef(order[1:], order[:-1])[0, 1]) < 0.04


def test_seed_determines_order(spark):
    baseline, same_seed, different_seed = (
        sorted(collect_tuples(shuffle_into_shards(spark.range(200), 4, seed)))
        for seed in (1, 1, 2)
    )
    assert baseline == same_seed != different_seed


def test_edge_case_rows_are_written_unchanged(spark, tmp_path):
    rows = [
        *enumerate([*EDGE_CASE_TEXTS, generate_prose(0, 50_000)]),
        *[(None, "same")] * 20,
    ]
    sharded_df = shuffle_into_shards(
        with_conflicting_columns(make_corpus(spark, rows)), 40
    )
    write_shards(sharded_df, str(tmp_path / "shards"))
    written_df = spark.read.parquet(str(tmp_path / "shards"))
    assert_rows(written_df.select("doc_id", "text"), rows)
    assert_rows(
        written_df.select("shard", "slot"),
        compute_expected_shard_positions(len(rows), 40),
    )
    assert set(CONFLICTING_COLUMNS) - set(written_df.columns) == {"Shard"}
    assert_rows(
        written_df.select("position", "target").distinct(), [("extra", "extra")]
    )


def test_empty_input_returns_no_shards(spark):
    assert shuffle_into_shards(make_corpus(spark, []), 4).collect() == []


def test_report_covers_every_document(spark, sample_dir, sample_texts):
    report_df = document_shards(spark, sample_dir)
    assert_rows(
        report_df.select("shard", "slot"),
        compute_expected_shard_positions(len(sample_texts), 40),
    )
    texts = {doc_id: text.encode() for doc_id, text in sample_texts.items()}
    expected = [
        (doc_id, len(text) + 16, zlib.crc32(text), "rows", None)
        for doc_id, text in texts.items()
    ]
    assert_rows(report_df.drop("shard", "slot"), expected)
