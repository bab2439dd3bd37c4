"""Tests for collision-counting nearest neighbour search against brute-force search."""

import math

import numpy as np
import pytest

from rillwork.llm.corpus import read_corpus_table
from rillwork.llm.neighbours import nearest_neighbours
from rillwork.llm.queries import embedding_neighbours
from tests.llm.corpora import table, with_conflicting_columns
from tests.support import assert_rows, collect_tuples

VECTOR_SCHEMA = "vec_id bigint, embedding array<double>"


def compute_recall(neighbours_df, vectors, query_ids):
    """Validate ranks and cosine similarity scores, then return recall@5."""
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    rows, hits = sorted(neighbours_df.collect()), 0
    for query_id in query_ids:
        similarities = unit_vectors @ unit_vectors[query_id]
        similarities[query_id] = -2
        _, ranks, ids, scores = zip(*(row for row in rows if row.query_id == query_id))
        assert ranks == (1, 2, 3, 4, 5) and list(scores) == sorted(scores, reverse=True)
        assert scores == pytest.approx(similarities[list(ids)], abs=1e-12)
        hits += len(set(ids) & set(np.argsort(-similarities)[:5]))
    assert len(rows) == 5 * len(query_ids)
    return hits / len(rows)


@pytest.mark.parametrize("spread, block_rows", [(100.0, 8192), (0.3, 8192), (1.0, 70)])
def test_recall_on_scattered_and_clustered_vectors(spark, spread, block_rows):
    rng = np.random.default_rng(1)
    centres = rng.normal(size=(40, 48))[rng.integers(0, 40, 5000)]
    vectors = centres + spread * rng.normal(size=centres.shape)
    vectors_df = table(spark, list(enumerate(vectors.tolist())), VECTOR_SCHEMA)
    neighbours_df = nearest_neighbours(
        vectors_df, vectors_df.where("vec_id % 50 = 0"), block_rows=block_rows
    )
    assert compute_recall(neighbours_df, vectors, range(0, 5000, 50)) >= 0.95


def test_ties_between_duplicate_vectors_are_broken_by_smallest_id(spark):
    vectors_df = table(
        spark, [(vec_id, [0.1, 0.7, -0.3]) for vec_id in range(900)], VECTOR_SCHEMA
    )
    neighbours_df = nearest_neighbours(
        vectors_df, vectors_df.where("vec_id = 1"), k=3, block_rows=100
    )
    assert_rows(neighbours_df, [(1, 1, 0, 1.0), (1, 2, 2, 1.0), (1, 3, 3, 1.0)])


def test_ignores_invalid_vectors(spark):
    valid_rows = [
        (0, [1.0, 0.0]),
        (1, [-1e300, 0.0]),
        (2, [3e-300, 4e-300]),
        (2, [3e-300, 4e-300]),
    ]
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, math.nan],
        [-math.inf, 1.0],
        [1.0, 0.0, 0.0],
    ]
    vectors_df = table(
        spark,
        [*valid_rows, *enumerate(invalid_vectors, 3), (None, [1.0, 0.0])],
        VECTOR_SCHEMA,
    )
    vectors_df = with_conflicting_columns(vectors_df)
    neighbours_df = nearest_neighbours(
        vectors_df, vectors_df.where("vec_id NOT IN (1, 2)")
    )
    assert_rows(neighbours_df, [(0, 1, 2, 0.6), (0, 2, 1, -1.0)])


def test_empty_input_returns_no_neighbours(spark):
    empty_df = table(spark, [], VECTOR_SCHEMA)
    one_row_df = table(spark, [(0, [1.0])], VECTOR_SCHEMA)
    assert (
        nearest_neighbours(empty_df, one_row_df).collect()
        == nearest_neighbours(one_row_df, empty_df).collect()
        == []
    )


def test_report_meets_recall_threshold(spark, sample_dir):
    vectors_df = read_corpus_table(spark, sample_dir, "embeddings").select(
        "vec_id", "embedding"
    )
    ids, vectors = zip(*sorted(collect_tuples(vectors_df)))
    assert (
        compute_recall(
            embedding_neighbours(spark, sample_dir), np.array(vectors), ids[::50]
        )
        >= 0.9
    )
