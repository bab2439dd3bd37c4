"""Streaming jobs with keyed state over readings that arrive in `reading_id` order."""

from bisect import bisect_left
from collections.abc import Iterable
from itertools import accumulate

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rillwork.functions.numbers import MAX_LONG, WIDE_INTEGER, exact_add
from rillwork.functions.text import format_tuple
from rillwork.operators.keyed_state import Shortcut, StateLogic
from rillwork.operators.windows import count_windows, filter_open_windows
from rillwork.sinks import Target, open_store
from rillwork.sinks.store import Table, Write
from rillwork.sources.streams import open_stream
from rillwork.sources.tables import Source, open_table, read_table
from rillwork.streaming.job import Step, StreamJob
from rillwork.streaming.keyed_state import fold_micro_batch
from rillwork.streaming.ordering import admit_ordered_rows
from rillwork.streaming.replay import Replay
from rillwork.streaming.state import State
from rillwork.streaming.windows import (
    update_count_windows,
    update_running_totals,
    save_count_windows,
)

METER_KEY = ["meter_id"]
IS_VALID = "meter_id IS NOT NULL AND reading IS NOT NULL"
PAIR_SIZE = 2
RESET_THRESHOLD = 1000

_INPUT_COLUMNS = ["reading_id", "reading"]

MEANS = Table(
    "means",
    "meter_id bigint, first_reading_id bigint, last_reading_id bigint, mean bigint, printed string",
)
PRINTED_MEANS = Table("printed_means", "printed string", text=True)
RUNNING_SUMS = Table(
    "running_sums",
    "reading_id bigint, meter_id bigint, running_count bigint, running_sum bigint",
)
INCREMENTED = Table(
    "incremented", "reading_id bigint, meter_id bigint, incremented bigint"
)


def increment_readings(
    spark: SparkSession, source: Source, output: Target, progress: str
) -> StreamJob:
    """Increment every incoming reading by one and write it. An overflow fails the job."""
    readings = open_stream(spark, source, "keyed_readings", in_any_order=True)
    incremented = readings.withColumn("incremented", exact_add("reading", F.lit(1)))
    store = open_store(spark, output)
    return StreamJob(
        incremented, lambda batch, _: [INCREMENTED.append(batch)], store, progress
    )


def average_count_windows(
    spark: SparkSession,
    source: Source,
    output: Target,
    progress: str,
    size: int = PAIR_SIZE,
    opening_state: str | None = None,
) -> StreamJob:
    """Write the integer mean of every `size` readings per meter, as a table and as text lines.

    `opening_state` is the path of a `save_open_windows` table that initializes a new job's state.
    """

    def process_batch(readings: DataFrame, state: State) -> list[Write]:
        means = (
            update_count_windows(
                readings, state, METER_KEY, "reading_id", "reading", size
            )
            .withColumnsRenamed(
                {"first_id": "first_reading_id", "last_id": "last_reading_id"}
            )
            .withColumn("printed", format_tuple("meter_id", "mean"))
        )
        return [MEANS.append(means), PRINTED_MEANS.append(means)]

    job = _build_per_meter_job(spark, source, output, progress, process_batch)
    if opening_state:
        job.seed(
            lambda state: save_count_windows(
                state, spark.read.parquet(opening_state), METER_KEY
            )
        )
    return job


def save_open_windows(
    spark: SparkSession, history: Source, output: str, size: int = PAIR_SIZE
) -> None:
    """Write the count and sum of each meter's incomplete window at the end of `history`."""
    readings = open_table(spark, history, "keyed_readings").where(IS_VALID)
    windows = count_windows(readings, METER_KEY, "reading_id", "reading", [size])
    filter_open_windows(windows, METER_KEY).write.parquet(output)


def sum_readings(
    spark: SparkSession, source: Source, output: Target, progress: str
) -> StreamJob:
    """Write each reading with its meter's running count and sum."""

    def process_batch(readings: DataFrame, state: State) -> list[Write]:
        totals = update_running_totals(
            readings, state, METER_KEY, "reading_id", "reading"
        )
        return [RUNNING_SUMS.append(totals)]

    return _build_per_meter_job(spark, source, output, progress, process_batch)


def sum_and_reset(threshold: int = RESET_THRESHOLD) -> StateLogic:
    """Build state logic that sums readings, then emits and resets on reaching `threshold`."""

    def update(
        state: tuple, reading_ids: list, readings: list
    ) -> tuple[tuple | None, list[tuple]]:
        # Resets only occur at a new maximum of the prefix sums, so binary search finds the next.
        sums = list(accumulate(readings, initial=state[1]))[1:]
        running_max = list(accumulate(sums, max))
        min_sum = min(sums)
        emitted, last_reset, offset = [], -1 - state[0], 0
        while True:
            start = max(last_reset + 1, 0)
            idx = bisect_left(running_max, offset + threshold, start)
            if min_sum - offset < -MAX_LONG - 1 or running_max[-1] - offset > MAX_LONG:
                _check_overflow(total - offset for total in sums[start : idx + 1])
            if idx == len(sums):
                return (
                    (idx - 1 - last_reset, sums[-1] - offset) if start < idx else None
                ), emitted
            emitted.append((reading_ids[idx], idx - last_reset, sums[idx] - offset))
            last_reset, offset = idx, sums[idx]

    def try_apply_summary(state: tuple, summary: tuple) -> tuple | None:
        count, total, min_sum, max_sum = map(int, summary)
        within_bounds = (
            -MAX_LONG <= state[1] + min_sum and state[1] + max_sum < threshold
        )
        return (state[0] + count, state[1] + total) if within_bounds else None

    if threshold < 1:
        raise ValueError("the level must be positive")
    return StateLogic(
        update,
        inputs=_INPUT_COLUMNS,
        default=(0, 0),
        state_schema="readings bigint, total bigint",
        output_schema="last_reading_id bigint, readings bigint, total bigint",
        in_bulk=True,
        shortcut=Shortcut(_sum_range_logic(), try_apply_summary),
    )


def logic_output_table(logic: StateLogic) -> Table:
    """Return the definition of the table that `run_meter_logic` writes."""
    return Table("emitted", f"meter_id bigint, {logic.output_schema}")


def run_meter_logic(
    spark: SparkSession,
    source: Source,
    output: Target,
    progress: str,
    logic: StateLogic,
) -> StreamJob:
    """Run the caller's state logic for each meter and write the rows that it emits."""

    def process_batch(readings: DataFrame, state: State) -> list[Write]:
        emitted = fold_micro_batch(readings, state, METER_KEY, ["reading_id"], logic)
        return [logic_output_table(logic).append(emitted)]

    return _build_per_meter_job(spark, source, output, progress, process_batch)


def reading_increment_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay readings and return each one incremented by one."""
    replay = Replay(read_table(spark, data_dir, "keyed_readings"))
    return replay.run(increment_readings(spark, *replay.locations)).read(INCREMENTED)


def count_window_mean_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mean of each pair of readings per meter, across a mid-window restart."""
    replay = Replay(
        read_table(spark, data_dir, "keyed_readings"), order_by="reading_id"
    )
    means = replay.run(average_count_windows(spark, *replay.locations)).read(MEANS)
    return means.drop("first_reading_id")


def count_window_handover_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the pair means of a stream bootstrapped from batch state at the midpoint ID."""
    readings = read_table(spark, data_dir, "keyed_readings")
    min_id, max_id = readings.agg(F.min("reading_id"), F.max("reading_id")).first()
    cutoff_id = 0 if min_id is None else (min_id + max_id) // 2

    replay = Replay(
        readings.where(F.col("reading_id") > cutoff_id), order_by="reading_id"
    )
    state_path = f"{replay.progress}/handover"
    save_open_windows(
        spark, readings.where(F.col("reading_id") <= cutoff_id), state_path
    )
    job = average_count_windows(spark, *replay.locations, opening_state=state_path)
    spans_cutoff = (F.col("first_reading_id") <= cutoff_id).alias("bridged")
    return (
        replay.run(job)
        .read(MEANS)
        .select("meter_id", "last_reading_id", "mean", spans_cutoff)
    )


def keyed_running_sum_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each reading with its meter's running count and sum, across a restart."""
    replay = Replay(
        read_table(spark, data_dir, "keyed_readings"), order_by="reading_id"
    )
    return replay.run(sum_readings(spark, *replay.locations)).read(RUNNING_SUMS)


def keyed_sum_and_reset_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a row for each time a meter's sum reaches 1,000 and resets, across a restart."""
    replay = Replay(
        read_table(spark, data_dir, "keyed_readings"), order_by="reading_id"
    )
    logic = sum_and_reset()
    return replay.run(run_meter_logic(spark, *replay.locations, logic)).read(
        logic_output_table(logic)
    )


def _sum_range_logic() -> StateLogic:
    """Build state logic that tracks the count, total and min/max running sum of readings."""

    def update(state: tuple, _: list, readings: list) -> tuple[tuple, list]:
        count, total, min_sum, max_sum = state
        sums = list(accumulate(readings, initial=total))
        return (
            count + len(readings),
            sums[-1],
            min(min_sum, *sums),
            max(max_sum, *sums),
        ), []

    schema = ", ".join(
        f"{name} {WIDE_INTEGER}" for name in ("n", "total", "lowest", "highest")
    )
    return StateLogic(
        update, _INPUT_COLUMNS, (0, 0, 0, 0), schema, "unused int", in_bulk=True
    )


def _check_overflow(sums: Iterable[int]) -> None:
    if not all(-MAX_LONG - 1 <= total <= MAX_LONG for total in sums):
        raise OverflowError("integer overflow: a meter's sum does not fit in 64 bits")


def _build_per_meter_job(
    spark: SparkSession, source: Source, output: Target, progress: str, step: Step
) -> StreamJob:
    """Build a job that passes only new readings with a non-null meter and value to `step`."""

    def process_batch(batch: DataFrame, state: State) -> list[Write]:
        return step(
            admit_ordered_rows(batch, state, ["reading_id"]).rows.where(IS_VALID), state
        )

    readings = open_stream(spark, source, "keyed_readings")
    return StreamJob(readings, process_batch, open_store(spark, output), progress)
