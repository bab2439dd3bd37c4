"""Feedback loops: repeatedly apply a step function to each row while a condition holds.

All iterations run inside one expression, so a loop needs no shuffle and no job per iteration,
and it works on both streaming and batch DataFrames.
"""

import math
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rillwork.plans.joins import lookup_join
from rillwork.plans.scratch import materialize_as_table


@dataclass(frozen=True)
class Loop:
    """A do-while loop that applies `step` to a value and repeats while `feed_back` is true.

    Each row runs between one and `max_passes` iterations. A null condition exits the loop.
    The value may be a struct.
    """

    step: Callable[[Column], Column]
    feed_back: Callable[[Column], Column]
    max_passes: int

    def __post_init__(self):
        if self.max_passes < 1:
            raise ValueError("a loop needs at least one pass")

    def run(self, df: DataFrame, seed_col: str) -> DataFrame:
        """Add `passes`, `final_value` and `finished` (false if `max_passes` stopped the loop).

        The step and the condition may reference the row's other columns.
        """
        value_type = df.schema[seed_col].dataType

        def apply_step(value: Column, passes: Column) -> Column:
            next_value = self.step(value).cast(value_type)
            return F.struct(next_value.alias("value"), passes.alias("passes"))

        def repeat(
            times: int, state: Column, advance: Callable[[Column], Column]
        ) -> Column:
            def advance_if_active(acc: Column, _: Column) -> Column:
                is_active = (acc["passes"] < self.max_passes) & self.feed_back(
                    acc["value"]
                )
                return F.when(is_active, advance(acc)).otherwise(acc)

            return F.aggregate(
                F.array_repeat(F.lit(0), times), state, advance_if_active
            )

        def run_iteration(state: Column) -> Column:
            return apply_step(state["value"], state["passes"] + 1)

        # Group iterations into blocks so that finished rows can skip a whole block at a time.
        block_size = math.isqrt(self.max_passes - 1) + 1
        initial = apply_step(F.col(seed_col), F.lit(1))
        final = repeat(
            block_size, initial, lambda state: repeat(block_size, state, run_iteration)
        )
        # Use a generator so that Spark does not copy the loop into every filter that references it.
        result_df = df.select(
            "*", F.inline(F.array(final)).alias("final_value", "passes")
        )
        is_unfinished = self.feed_back(F.col("final_value"))
        return result_df.withColumn(
            "finished", ~F.coalesce(is_unfinished, F.lit(False))
        )

    def run_per_distinct_seed(self, df: DataFrame, seed_col: str) -> DataFrame:
        """Like `run` on a batch DataFrame, but evaluate the loop once per distinct seed.

        The step and the condition may reference only the loop value.
        """
        num_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        seeds_df = df.select(seed_col).distinct().repartition(num_partitions, seed_col)
        # Wrap the join key in a struct to make the join null-safe.
        result_df = (
            self.run(seeds_df, seed_col)
            .withColumn("_seed", F.struct(seed_col))
            .drop(seed_col)
        )
        keyed_df = df.withColumn("_seed", F.struct(seed_col))
        return lookup_join(keyed_df, materialize_as_table(result_df), ["_seed"]).drop(
            "_seed"
        )
