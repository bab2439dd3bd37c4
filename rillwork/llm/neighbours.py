"""Approximate nearest neighbour search using LSH collision counting.

Vectors are projected onto many random directions and sorted along each one. A vector collides with
a query on a projection if it falls within a window centred on the query. Widening the windows
replaces rehashing at a larger radius, and only vectors with enough collisions are scored against
the query (Huang et al., "Query-aware locality-sensitive hashing", VLDB 2015).
"""

import math
from collections.abc import Iterator
from statistics import NormalDist

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rillwork.llm.staging import stored

# Window half-width in search radii, chosen to best separate near vectors from far ones.
_HALF_WIDTH = 1.3
_INITIAL_RADIUS = 0.125
_DIAMETER = 2.0

_NEIGHBOUR_SCHEMA = pa.schema(
    {"query_id": pa.int64(), "vec_id": pa.int64(), "score": pa.float64()}
)


def nearest_neighbours(
    vectors: DataFrame,
    queries: DataFrame,
    k: int = 5,
    lines: int = 128,
    miss_probability: float = 0.02,
    block_rows: int = 8192,
    seed: int = 0,
) -> DataFrame:
    """Return `query_id`, `rank`, `vec_id` and cosine `score` for each query's top `k` neighbours.

    Both inputs need `vec_id` and `embedding`; other columns are ignored. Scores are exact, ties are
    broken by ascending id, and self-matches are excluded. `lines` is the number of random
    projections. Each true neighbour is missed with probability at most `miss_probability`. All
    vectors are indexed in shards of about `block_rows` rows and queried in blocks of the same size.

    Rows are dropped if the id or vector is null, or if the vector is empty, all zeros or contains a
    null or non-finite value. Only vectors of the same dimension are compared. Rows are deduplicated
    by id, keeping the smallest vector in sort order. If either input is empty, so is the result.
    """
    if min(k, lines, block_rows) < 1:
        raise ValueError("k, lines and block_rows must be positive")
    vectors = stored(_clean_vectors(vectors))
    queries = stored(_clean_vectors(queries))
    partition_counts = {
        "shard": max(1, math.ceil(vectors.count() / block_rows)),
        "block": max(1, math.ceil(queries.count() / block_rows)),
    }

    def search_shard(shard: pa.Table, query_block: pa.Table) -> pa.Table:
        neighbours = []
        if shard.num_rows and query_block.num_rows:
            index = CollisionIndex(
                *_to_scaled_arrays(shard), lines, miss_probability, seed
            )
            for query_id, query in zip(*_to_scaled_arrays(query_block)):
                neighbours += [
                    (query_id, *hit) for hit in index.search(query_id, query, k)
                ]
        return pa.Table.from_struct_array(
            pa.array(neighbours, pa.struct(_NEIGHBOUR_SCHEMA))
        )

    def partition_and_replicate(df: DataFrame, partition_col: str, replica_col: str):
        return df.withColumns(
            {
                "length": F.size("embedding"),
                partition_col: F.pmod(
                    F.hash("vec_id"), F.lit(partition_counts[partition_col])
                ),
                replica_col: F.explode(
                    F.sequence(F.lit(0), F.lit(partition_counts[replica_col] - 1))
                ),
            }
        ).groupBy("length", "shard", "block")

    cogrouped = partition_and_replicate(vectors, "shard", "block").cogroup(
        partition_and_replicate(queries, "block", "shard")
    )
    candidates = cogrouped.applyInArrow(
        search_shard, "query_id bigint, vec_id bigint, score double"
    )
    rank_window = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    ranked = candidates.withColumn("rank", F.row_number().over(rank_window))
    return ranked.where(F.col("rank") <= k).select(
        "query_id", "rank", "vec_id", "score"
    )


class CollisionIndex:
    """In-memory LSH index of one shard's vectors, sorted along each random projection."""

    def __init__(
        self,
        ids: np.ndarray,
        vectors: np.ndarray,
        lines: int,
        miss_probability: float,
        seed: int,
    ):
        self._ids, self._vectors = ids, vectors
        self._norms = np.linalg.norm(vectors, axis=1)
        self._directions = np.random.default_rng(seed).standard_normal(
            (lines, vectors.shape[1])
        )

        # Offset the projections into disjoint ranges so one searchsorted call covers them all.
        max_extent = (
            np.linalg.norm(self._directions, axis=1).max() + _HALF_WIDTH * _DIAMETER
        )
        self._origins = 2 * max_extent * np.arange(lines)
        projections = (
            self._directions @ (vectors / self._norms[:, None]).T
            + self._origins[:, None]
        )
        order = np.argsort(projections, axis=1)
        self._places = np.take_along_axis(projections, order, axis=1).ravel()
        self._rows = order.ravel().astype(np.min_scalar_type(len(ids)))

        # Independent per-projection collision probability for a vector at the search radius.
        collision_prob = 2 * NormalDist().cdf(_HALF_WIDTH) - 1
        stddev = math.sqrt(lines * collision_prob * (1 - collision_prob))
        self._threshold = int(
            NormalDist(lines * collision_prob, stddev).inv_cdf(miss_probability)
        )

    def search(
        self, query_id: int, query: np.ndarray, k: int
    ) -> Iterator[tuple[int, float]]:
        """Expand the radius until it covers `k` scored vectors, and return their ids and scores."""
        norm = np.linalg.norm(query)
        centres = self._directions @ (query / norm) + self._origins
        lows = highs = np.searchsorted(self._places, centres).tolist()
        collisions = np.zeros(len(self._ids), np.intp)
        unscored = self._ids != query_id
        rows, scores = np.empty(0, np.intp), np.empty(0)
        radius, target_radius = 0.0, _DIAMETER

        while radius < target_radius:
            radius = min(max(2 * radius, _INITIAL_RADIUS), target_radius)
            bounds = centres - _HALF_WIDTH * radius, centres + _HALF_WIDTH * radius
            new_lows, new_highs = np.searchsorted(self._places, bounds).tolist()
            new_rows = [
                self._rows[start:end]
                for start, end in zip(new_lows + highs, lows + new_highs)
            ]
            collisions += np.bincount(
                np.concatenate(new_rows), minlength=len(collisions)
            )
            lows, highs = new_lows, new_highs

            threshold = self._threshold if radius < _DIAMETER else 0
            candidates = np.flatnonzero(unscored & (collisions >= threshold))
            unscored[candidates] = False
            cosines = (self._vectors[candidates] * query).sum(axis=1) / (
                self._norms[candidates] * norm
            )
            rows = np.append(rows, candidates)
            scores = np.append(scores, cosines)
            top_k = np.lexsort((self._ids[rows], -scores))[:k]
            rows, scores = rows[top_k], scores[top_k]
            if len(rows) == k:
                target_radius = math.sqrt(max(2 - 2 * scores[-1], 0))
        return zip(self._ids[rows].tolist(), scores.tolist())


def _clean_vectors(df: DataFrame) -> DataFrame:
    is_finite = F.forall("embedding", lambda x: F.abs(x) < float("inf"))
    is_nonzero = F.exists("embedding", lambda x: x != 0)
    valid_vectors = df.where(F.col("vec_id").isNotNull() & is_finite & is_nonzero)
    return valid_vectors.groupBy("vec_id").agg(F.min("embedding").alias("embedding"))


def _to_scaled_arrays(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    values = table["embedding"].combine_chunks().flatten().to_numpy().astype(np.float64)
    vectors = values.reshape(table.num_rows, -1)
    # Power-of-two scaling preserves cosines and avoids overflow or underflow when squaring.
    _, exponents = np.frexp(np.abs(vectors).max(axis=1, keepdims=True))
    return table["vec_id"].to_numpy(), np.ldexp(vectors, -exponents)
