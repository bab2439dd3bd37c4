"""Shuffle rows uniformly at random into shards of exact size, using a single exchange.

The number of rows each input partition sends to each target is sampled up front from the
multivariate hypergeometric distribution implied by a uniform permutation. Permuting locally before
and after the exchange then makes every order equally likely (Gustedt, "Efficient sampling of
random permutations", 2008).
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rillwork.llm.corpus import unique_column_name
from rillwork.llm.staging import stored

# `monotonically_increasing_id` stores the row number in this many low bits, below the partition id.
_ROW_BITS = 33

# Targets are hash-partitioned across tasks, so each task needs several to keep the load balanced.
_TARGETS_PER_PARTITION = 16


def shuffle_into_shards(df: DataFrame, n_shards: int, seed: int = 0) -> DataFrame:
    """Randomly assign each row a `shard` and a `slot`, its contiguous index within that shard.

    Accepts any schema. Shard sizes differ by at most one row, with the larger shards first.
    Assignment ignores column values, so null and duplicate rows need no special handling and key
    skew cannot occur. The order is deterministic for the same seed and input partitions. Existing
    `shard` and `slot` columns are replaced, and empty input produces empty output.
    """
    if n_shards < 1:
        raise ValueError("there must be at least one shard")
    df = df.drop("shard", "slot")
    position_col = unique_column_name(df, "position")
    target_col = unique_column_name(df, "target")
    source_seed, target_seed = np.random.SeedSequence(seed).generate_state(2).tolist()

    # Materialize the order within each partition so that a retried task sends the same rows.
    permuted = df.sortWithinPartitions(F.rand(source_seed))
    permuted = stored(
        permuted.withColumn(position_col, F.monotonically_increasing_id())
    )
    counts = sorted(
        permuted.groupBy(F.shiftright(position_col, _ROW_BITS)).count().collect()
    )
    partition_ids, partition_sizes = np.array(counts, np.int64).reshape(-1, 2).T

    # Each target is a contiguous slot range in one shard, so no task has to process a whole shard.
    targets_per_shard = max(
        1, math.ceil(_TARGETS_PER_PARTITION * len(partition_sizes) / n_shards)
    )
    capacities = np.stack(
        [
            _even_split(n, targets_per_shard)
            for n in _even_split(partition_sizes.sum(), n_shards)
        ]
    )
    first_slots = (capacities.cumsum(axis=1) - capacities).ravel()

    @F.arrow_udf("shard int, first_slot bigint")
    def assign_targets(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        current_source, target_ends = None, None
        for batch in batches:
            row_partition_ids, row_numbers = np.divmod(batch.to_numpy(), 1 << _ROW_BITS)
            source_indices = np.searchsorted(partition_ids, row_partition_ids)
            targets = np.empty(len(batch), np.int32)
            for source_index in np.unique(source_indices):
                if source_index != current_source:
                    current_source = source_index
                    target_ends = sample_transfer_counts(
                        partition_sizes, capacities.ravel(), source_index, seed
                    ).cumsum()
                source_mask = source_indices == source_index
                targets[source_mask] = np.searchsorted(
                    target_ends, row_numbers[source_mask], "right"
                )
            fields = [targets // targets_per_shard, first_slots[targets]]
            yield pa.StructArray.from_arrays(fields, ["shard", "first_slot"])

    sort_key = F.xxhash64(F.lit(target_seed), position_col)
    row_number = F.row_number().over(
        Window.partitionBy(target_col).orderBy(sort_key, position_col)
    )
    shard_columns = {
        "shard": F.col(target_col)["shard"],
        "slot": F.col(target_col)["first_slot"] + row_number - 1,
    }
    return (
        permuted.withColumn(target_col, assign_targets(position_col))
        .withColumns(shard_columns)
        .drop(position_col, target_col)
    )


def write_shards(sharded: DataFrame, path: str) -> None:
    """Write one `shard=<n>` directory per shard, with each Parquet file sorted by slot."""
    sharded.sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(
        path
    )


def sample_transfer_counts(
    partition_sizes: np.ndarray, capacities: np.ndarray, source_index: int, seed: int
) -> np.ndarray:
    """Sample the number of rows one source partition sends to each target.

    The partitions are bisected repeatedly, splitting the target capacities between the two halves.
    Each split has its own seed, so all tasks derive the same transfer matrix while holding only one
    row of it.
    """
    low, high = 0, len(partition_sizes)
    while high - low > 1:
        middle = (low + high) // 2
        rng = np.random.default_rng([seed, low, high])
        lower_capacities = draw_without_replacement(
            rng, capacities, partition_sizes[low:middle].sum()
        )
        if source_index < middle:
            high, capacities = middle, lower_capacities
        else:
            low = middle
            capacities = capacities - lower_capacities
    return capacities


def draw_without_replacement(
    rng: np.random.Generator, category_sizes: np.ndarray, n_draws: int
) -> np.ndarray:
    """Sample per-category counts from a multivariate hypergeometric distribution.

    NumPy's built-in sampler is limited to a billion items. This one adds or removes items through
    Bernoulli trials until the sample has `n_draws` items. All items are treated symmetrically, so
    the distribution is exact.
    """
    sampled = np.zeros_like(category_sizes)
    while remaining := n_draws - sampled.sum():
        pool = category_sizes - sampled if remaining > 0 else sampled
        sampled += np.sign(remaining) * rng.binomial(pool, abs(remaining) / pool.sum())
    return sampled


def _even_split(total: int, n_parts: int) -> np.ndarray:
    return total // n_parts + (np.arange(n_parts) < total % n_parts)
