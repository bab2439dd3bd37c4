"""A feedback loop that decrements a value until it is no longer positive."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rillwork.functions.numbers import exact_add
from rillwork.operators.loops import Loop
from rillwork.sources.tables import read_table

COUNTDOWN = Loop(
    step=lambda value: exact_add(value, F.lit(-1)),
    feed_back=lambda value: value > 0,
    max_passes=1000,
)


def extract_reading_seeds(readings: DataFrame) -> DataFrame:
    """Return the distinct non-null readings as (`seed_id`, `seed`) rows."""
    return (
        readings.selectExpr("reading_id AS seed_id", "reading AS seed")
        .dropna()
        .distinct()
    )


def run_loop(
    seeds: DataFrame,
    output: str,
    step: Callable[[Column], Column] = COUNTDOWN.step,
    should_continue: Callable[[Column], Column] = COUNTDOWN.feed_back,
    max_passes: int = COUNTDOWN.max_passes,
) -> DataFrame:
    """Run a loop on each row's `seed`, write the result to Parquet and read it back.

    Rows that exited the loop go to the `finished=true` partition under `output`. Rows still
    iterating after `max_passes` go to `finished=false`.
    """
    results = Loop(step, should_continue, max_passes).run_per_distinct_seed(
        seeds, "seed"
    )
    results = results.select(*seeds.columns, "passes", "final_value", "finished")
    results.write.parquet(output, partitionBy="finished")
    return seeds.sparkSession.read.schema(results.schema).parquet(output)


def countdown_pass_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the readings that enter, exit and are fed back in each pass of the countdown."""
    seeds = extract_reading_seeds(read_table(spark, data_dir, "keyed_readings"))
    results = COUNTDOWN.run(
        seeds.groupBy("seed").agg(F.count("*").alias("seeds")), "seed"
    )
    # There are at most two outcomes per pass, so the explode cost is independent of input size.
    outcomes = results.groupBy("passes", "finished").agg(F.sum("seeds").alias("seeds"))
    exploded = outcomes.withColumn("pass_no", F.expr("explode(sequence(1, passes))"))
    profile = exploded.groupBy("pass_no").agg(
        F.sum("seeds").alias("entered"),
        F.sum(F.expr("if(finished AND pass_no = passes, seeds, 0)")).alias("exited"),
    )
    return profile.withColumn("fed_back", F.col("entered") - F.col("exited"))
