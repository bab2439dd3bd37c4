"""Cluster near-duplicate documents using LSH banding over HyperMinHash sketches.

Documents with identical shingle sets are linked first and reduced to one representative. Documents
that share a band key form a bucket, and buckets with the same minimum id (the *leader*) form a
cell. A task finds a cell's connected components without comparing all pairs: it skips pairs that
are already connected, and computes exact Jaccard similarity only when the estimate is high enough.

A cell too large for one task is first processed in blocks. If multiple components remain, only the
members outside the largest one need to be compared across blocks.
"""

import math
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property
from itertools import groupby, islice

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_128_digest

from rillwork.llm.blocks import map_blocks
from rillwork.llm.components import connected_components
from rillwork.llm.corpus import (
    DOCUMENT_KEY_TYPE,
    join_document_results,
    document_key,
    repartition_small_input,
    drop_rejected_documents,
)
from rillwork.llm.hyperminhash import (
    BAND_REGISTERS,
    BANDS,
    BUCKETS,
    band_keys,
    estimate_jaccard,
    shingle_hashes,
    compute_sketches,
)
from rillwork.llm.staging import (
    filter_multi_value_groups,
    shuffle_join,
    stored,
    stores_result,
)
from rillwork.plans.joins import lookup_join

# Probability that a pair exactly at the threshold shares too few bands to become a candidate.
MISS_PROBABILITY = 1e-6

# Approximate block size in 8-byte hashes. Each sketch counts as `_SKETCH_WEIGHT` hashes.
BLOCK_SHINGLES = 250_000
_SKETCH_WEIGHT = 256

# Pruning is worth its cost once a cell has more blocks than this outside its largest component.
_MAX_MINORITY_BLOCKS = 8


@dataclass(frozen=True)
class Similarity:
    """Link texts whose `width`-word shingle sets have at least `percent`% Jaccard similarity."""

    width: int = 5
    percent: int = 75

    def __post_init__(self):
        if self.width < 1 or not 50 <= self.percent <= 100:
            raise ValueError("width must be positive, and percent between 50 and 100")

    def links(self, left: np.ndarray, right: np.ndarray) -> bool:
        """Return whether the exact Jaccard similarity of two shingle sets meets the threshold."""
        n_common = len(np.intersect1d(left, right, assume_unique=True))
        return 100 * n_common >= self.percent * (len(left) + len(right) - n_common)

    @cached_property
    def least_bands(self) -> int:
        """Return the minimum number of bands that a linked pair shares with high probability."""
        match_prob = (self.percent / 100) ** BAND_REGISTERS
        miss_prob = 0.0
        for count in range(BANDS):
            miss_prob += (
                math.comb(BANDS, count)
                * match_prob**count
                * (1 - match_prob) ** (BANDS - count)
            )
            if miss_prob > MISS_PROBABILITY:
                return max(count, 1)
        return BANDS

    @property
    def least_estimate(self) -> float:
        """Return the cutoff for Jaccard estimates, six standard errors below the threshold."""
        threshold = self.percent / 100
        return (
            threshold
            - 6 * math.sqrt(threshold * (1 - threshold) / BUCKETS)
            - 1 / BUCKETS
        )


@stores_result
def near_duplicate_groups(
    docs: DataFrame,
    similarity: Similarity = Similarity(),
    block_shingles: int = BLOCK_SHINGLES,
) -> DataFrame:
    """Return `doc_id`, `document`, `n_shingles`, `component_id` and `kept` for every row.

    `component_id` is the minimum id in the connected component, and that document is marked `kept`.
    Null texts and texts without words are never linked. Rows with a null id are also never linked;
    they get a null component and are kept. Rows that share an id are treated as one document with
    the links of all its texts. Other columns are ignored. Texts are never truncated, and empty
    input produces an empty result.
    """
    docs = docs.select(F.col("doc_id").cast("long"), "text")
    sketches = stored(_build_sketches(docs, similarity.width))
    valid_sketches = sketches.where("n_shingles > 0 AND doc_id IS NOT NULL")
    roots = _find_roots(docs, valid_sketches, similarity, block_shingles)
    doc_metadata = sketches.select("doc_id", "document", "n_shingles")
    return _with_components(doc_metadata, roots).withColumn(
        "kept", F.col("doc_id").eqNullSafe(F.col("component_id"))
    )


def drop_near_duplicates(
    docs: DataFrame, similarity: Similarity = Similarity()
) -> DataFrame:
    """Keep the rows with the minimum id in each near-duplicate group, preserving all columns."""
    return drop_rejected_documents(
        docs, near_duplicate_groups(docs, similarity).where(~F.col("kept"))
    )


def merge_component_labels(
    labels: np.ndarray,
    shingle_sets: Sequence[np.ndarray],
    registers: np.ndarray,
    bands: np.ndarray,
    similarity: Similarity,
) -> np.ndarray:
    """Merge documents that are linked or share a label, giving each group its minimum label."""
    sizes = np.array([len(hashes) for hashes in shingle_sets])
    labels = labels.copy()
    pending = np.arange(len(labels))
    while (labels[pending] != labels[pending[0]]).any():
        # Process small components first, since the loop can stop once only the largest remains.
        _, first_indices, counts = np.unique(
            labels[pending], return_index=True, return_counts=True
        )
        pivot = pending[first_indices[counts.argmin()]]
        pending = pending[pending != pivot]
        candidates = pending[labels[pending] != labels[pivot]]
        candidates = candidates[
            (bands[candidates] == bands[pivot]).sum(axis=1) >= similarity.least_bands
        ]
        if not len(candidates):
            continue
        sketches = registers[candidates], registers[pivot]
        estimates = estimate_jaccard(*sketches, sizes[candidates], sizes[pivot])
        for candidate in candidates[estimates >= similarity.least_estimate]:
            low, high = sorted([labels[pivot], labels[candidate]])
            if low != high and similarity.links(
                shingle_sets[pivot], shingle_sets[candidate]
            ):
                labels[labels == high] = low
    return labels


def _find_roots(
    docs: DataFrame, sketches: DataFrame, similarity: Similarity, block_shingles: int
) -> DataFrame:
    first_doc = F.min(F.struct("document", "bands")).alias("first")
    representatives = stored(
        sketches.groupBy("fingerprint").agg(first_doc).select("fingerprint", "first.*")
    )
    representative_ids = representatives.selectExpr("fingerprint", "document.id")
    exact_edges = shuffle_join(sketches, representative_ids, ["fingerprint"]).select(
        "doc_id", "id"
    )
    candidates = _fetch_candidates(docs, representatives, similarity)
    members = candidates.withColumns(
        {"leader": F.explode("leaders"), "weight": F.col("n_shingles") + _SKETCH_WEIGHT}
    )

    # Replicate the leader to every block of its cell, which connects most of the blocks.
    n_blocks = F.ceil(F.sum("weight") / block_shingles).alias("n_blocks")
    large_cells = stored(members.groupBy("leader").agg(n_blocks).where("n_blocks > 1"))
    with_block_counts = lookup_join(members, large_cells, ["leader"], "left").fillna(
        1, "n_blocks"
    )
    leader_blocks = F.when(
        F.expr("doc_id = leader"), F.expr("sequence(0L, n_blocks - 1)")
    )
    block_id = F.explode(leader_blocks.otherwise(F.array(_hash_block_id("n_blocks"))))
    tiles = with_block_counts.withColumns(
        {"tile": block_id, "component_id": F.col("doc_id")}
    )
    roots = connected_components(
        exact_edges.union(_find_edges_within_tiles(tiles, similarity))
    )
    if large_cells.isEmpty():
        return roots

    members = _with_components(lookup_join(members, large_cells, ["leader"]), roots)
    unresolved_cells = _find_unresolved_cells(members, block_shingles)
    if (
        max_minority_blocks := unresolved_cells.agg(F.max("stray_blocks")).first()[0]
    ) is None:
        return roots
    if max_minority_blocks > _MAX_MINORITY_BLOCKS:
        members = _prune_unlinkable_members(members, similarity)
        unresolved_cells = _find_unresolved_cells(members, block_shingles)
    tiles = _block_pairs(lookup_join(members, unresolved_cells, ["leader"]))
    return connected_components(
        roots.union(_find_edges_within_tiles(tiles, similarity))
    )


def _build_sketches(docs: DataFrame, width: int) -> DataFrame:
    def sketch_block(doc_ids: pa.Array, keys: pa.Array, texts: pa.Array) -> list:
        shingle_sets = shingle_hashes(texts, width)
        sizes = map(len, shingle_sets)
        fingerprints = map(xxh3_128_digest, shingle_sets)
        return [
            doc_ids,
            keys,
            list(sizes),
            list(fingerprints),
            list(band_keys(compute_sketches(shingle_sets))),
        ]

    schema = (
        f"doc_id bigint, document {DOCUMENT_KEY_TYPE}, n_shingles bigint, fingerprint binary,"
        " bands array<bigint>"
    )
    keyed_docs = repartition_small_input(docs).select(
        "doc_id", document_key().alias("document"), "text"
    )
    return map_blocks(keyed_docs, sketch_block, schema)


def _fetch_candidates(
    docs: DataFrame, representatives: DataFrame, similarity: Similarity
) -> DataFrame:
    """Fetch the `leaders`, sketches and shingle sets of documents that share enough bands."""

    def build_candidate_columns(
        keys: pa.Array, leaders: pa.Array, texts: pa.Array
    ) -> list:
        shingle_sets = shingle_hashes(texts, similarity.width)
        registers = compute_sketches(shingle_sets)
        packed = (
            [row.tobytes() for row in matrix]
            for matrix in (registers, band_keys(registers))
        )
        hashes = [shingles.view(np.int64) for shingles in shingle_sets]
        return [
            keys.field("id"),
            keys,
            leaders,
            list(map(len, shingle_sets)),
            *packed,
            hashes,
        ]

    doc_buckets = representatives.select("document", F.explode("bands").alias("bucket"))
    id_bounds = F.min("document.id").alias("leader"), F.max("document.id").alias("last")
    shared_buckets = stored(
        doc_buckets.groupBy("bucket")
        .agg(*id_bounds)
        .where("leader < last")
        .drop("last")
    )
    buckets_by_doc = shuffle_join(doc_buckets, shared_buckets, ["bucket"]).groupBy(
        "document"
    )
    band_counts = buckets_by_doc.agg(
        F.collect_set("leader").alias("leaders"), F.count("*").alias("n_bands")
    )
    candidates = stored(band_counts.where(F.col("n_bands") >= similarity.least_bands))
    texts = join_document_results(docs, candidates, "own", "inner").select(
        "own.document", "own.leaders", "text"
    )
    schema = (
        f"doc_id bigint, document {DOCUMENT_KEY_TYPE}, leaders array<bigint>, n_shingles bigint,"
        " registers binary, bands binary, hashes array<bigint>"
    )
    return stored(map_blocks(texts.distinct(), build_candidate_columns, schema))


def _find_edges_within_tiles(tiles: DataFrame, similarity: Similarity) -> DataFrame:
    """Compare members within each (`leader`, `tile`) group and return edges between components."""

    def iter_members(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
        for batch in batches:
            *scalar_columns, hashes = batch.columns
            shingle_sets = hashes.to_numpy(zero_copy_only=False)
            yield from zip(
                *(column.to_pylist() for column in scalar_columns), shingle_sets
            )

    def iter_edges(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple[int, int]]:
        for _, tile in groupby(iter_members(batches), key=lambda member: member[:2]):
            _, _, old_labels, registers, bands, shingle_sets = zip(*tile)
            registers = np.frombuffer(b"".join(registers), "<u2").reshape(-1, BUCKETS)
            bands = np.frombuffer(b"".join(bands), np.int64).reshape(-1, BANDS)
            new_labels = merge_component_labels(
                np.array(old_labels), shingle_sets, registers, bands, similarity
            ).tolist()
            yield from {
                pair for pair in zip(old_labels, new_labels) if pair[0] != pair[1]
            }

    def iter_edge_batches(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        edges = iter_edges(batches)
        while pairs := list(islice(edges, 10_000)):
            yield pa.record_batch(
                list(np.array(pairs).T), names=["component_id", "merged_id"]
            )

    members = tiles.select(
        "leader", "tile", "component_id", "registers", "bands", "hashes"
    )
    sorted_members = members.repartition("leader", "tile").sortWithinPartitions(
        "leader", "tile"
    )
    return sorted_members.mapInArrow(
        iter_edge_batches, "component_id bigint, merged_id bigint"
    )


def _find_unresolved_cells(members: DataFrame, block_shingles: int) -> DataFrame:
    """Return multi-component cells with their largest (`main`) component and block counts."""
    component_weights = members.groupBy("leader", "component_id").agg(
        F.sum("weight").alias("weight")
    )
    cells = component_weights.groupBy("leader").agg(
        F.max_by("component_id", "weight").alias("main"),
        F.ceil(F.max("weight") / block_shingles).alias("main_blocks"),
        F.ceil((F.sum("weight") - F.max("weight")) / block_shingles).alias(
            "stray_blocks"
        ),
    )
    return stored(cells.where("stray_blocks > 0"))


def _block_pairs(members: DataFrame) -> DataFrame:
    """Replicate members so each minority block shares a `tile` with every block in its cell."""
    is_minority = F.col("component_id") != F.col("main")
    n_minority_blocks = F.col("stray_blocks")
    n_blocks = F.col("stray_blocks") + F.col("main_blocks")
    block_id = F.when(is_minority, _hash_block_id("stray_blocks"))
    block_id = block_id.otherwise(n_minority_blocks + _hash_block_id("main_blocks"))
    paired_blocks = F.sequence(
        F.lit(0), F.when(is_minority, n_blocks).otherwise(n_minority_blocks) - 1
    )
    tile_id = F.least(block_id, "partner") * n_blocks + F.greatest(block_id, "partner")
    return members.withColumn("partner", F.explode(paired_blocks)).withColumn(
        "tile", tile_id
    )


def _prune_unlinkable_members(members: DataFrame, similarity: Similarity) -> DataFrame:
    """Drop members that share too few shingles with all other components combined.

    The bound is linear-time and never drops a true match. It removes cells caused by boilerplate.
    """
    documents = members.select("document", "component_id", "hashes").dropDuplicates(
        ["document"]
    )
    shingles = documents.select(
        "document", "component_id", F.explode("hashes").alias("shingle")
    )
    shared_counts = (
        filter_multi_value_groups(shingles, ["shingle"], "component_id")
        .groupBy("document")
        .count()
    )
    min_sizes = members.groupBy("leader").agg(F.min("n_shingles").alias("least"))
    with_bounds = shuffle_join(members, stored(shared_counts), ["document"])
    with_bounds = lookup_join(with_bounds, stored(min_sizes), ["leader"])
    min_union_size = F.col("n_shingles") + F.greatest(
        F.col("least") - F.col("count"), F.lit(0)
    )
    return with_bounds.where(
        100 * F.col("count") >= similarity.percent * min_union_size
    )


def _hash_block_id(block_count_col: str) -> Column:
    return F.pmod(F.xxhash64("leader", "document"), block_count_col)


def _with_components(df: DataFrame, roots: DataFrame) -> DataFrame:
    with_roots = shuffle_join(df, roots.toDF("doc_id", "root"), ["doc_id"], "left")
    return with_roots.withColumn("component_id", F.coalesce("root", "doc_id")).drop(
        "root"
    )
