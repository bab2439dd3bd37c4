"""A Structured Streaming query whose output and state survive stops, crashes and replays."""

import logging
import uuid
from collections.abc import Callable, Sequence
from contextlib import ExitStack
from dataclasses import dataclass
from datetime import timedelta
from functools import cached_property, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from rillwork.operators.windows import format_interval
from rillwork.plans.concurrency import run_concurrently
from rillwork.plans.files import SharedPath
from rillwork.plans.scratch import materialize, scratch_scope
from rillwork.session import (
    CLEAN_CHECKPOINTS_SETTING,
    is_single_machine,
    using_settings,
)
from rillwork.sinks.folder import FolderStore, StagedCommit
from rillwork.sinks.store import BatchId, Store, Table, Write
from rillwork.sources.bounded import empty_dataframe
from rillwork.streaming.state import State

PROGRESS_INTERVAL = timedelta(seconds=5)

# RocksDB lets state exceed the heap and checkpoints incrementally. Session settings take precedence.
STATE_STORE_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}

# Transforms a micro-batch into writes, reading and updating the job's state.
Step = Callable[[DataFrame, State], Sequence[Write]]

_log = logging.getLogger(__name__)


@dataclass
class StreamJob:
    """Runs `step` on each micro-batch of `source` and commits its writes to `output`.

    `progress` is the checkpoint directory for offsets and state, from which the job resumes.
    Each batch is committed exactly once, or at least once if `exactly_once` is False.

    Set `stateful_source` if the source ends in a streaming aggregation or deduplication. Spark
    requires such a batch to be evaluated once and in full, regardless of how the step uses it.
    When the input ends, `held_back` reads the rows not yet emitted from Spark's checkpoint.
    """

    source: DataFrame
    step: Step
    output: Store
    progress: str
    output_mode: str = "append"
    exactly_once: bool = True
    stateful_source: bool = False
    held_back: Callable[[SparkSession, str], DataFrame] | None = None

    def __post_init__(self):
        if not self.progress:
            raise ValueError("a streaming job needs a progress location")

    def start(self, interval: timedelta = PROGRESS_INTERVAL) -> StreamingQuery:
        """Start a query that processes new input and checkpoints every `interval` until stopped."""
        if self._spark.conf.get(CLEAN_CHECKPOINTS_SETTING, "false") != "true":
            _log.warning(
                "set %s=true, or old checkpoints pile up", CLEAN_CHECKPOINTS_SETTING
            )
        return self._start(processingTime=format_interval(interval))

    def catch_up(self) -> None:
        """Process all available input, then stop."""
        self._start(availableNow=True).awaitTermination()

    def finish(self) -> None:
        """Process all available input, flush buffered output and mark the input as ended.

        The job cannot be restarted afterwards. Repeated calls are no-ops.
        """
        if self._has_ended():
            return
        self.catch_up()
        state = State(self._state_store, input_ended=True)
        if self.held_back and (self._checkpoint / "state").exists():
            writes = self.step(
                self.held_back(self._spark, str(self._checkpoint)), state
            )
        elif state.holds_output:
            writes = self.step(empty_dataframe(self._spark, self.source.schema), state)
        else:
            writes = []
        if writes:
            self.output.commit(writes, self._last_batch)
        self._state_store.commit([], self._last_batch)

    def seed(self, initialize_state: Callable[[State], None]) -> None:
        """Initialize the job's state, unless saved state already exists."""
        if not self._state_store.notes():
            state = State(self._state_store)
            initialize_state(state)
            self._commit([], state, BatchId(f"{self._name}-seed", 0))

    @property
    def set_aside(self) -> Table:
        """The quarantine table for source rows that arrived too far out of order to process.

        A job that tracks only its position cannot distinguish these rows from redeliveries, so
        it writes both here.
        """
        return Table("set_aside", self.source.schema)

    @property
    def _spark(self) -> SparkSession:
        return self.source.sparkSession

    @property
    def _checkpoint(self) -> SharedPath:
        return SharedPath(self._spark, self.progress) / "stream"

    @cached_property
    def _state_store(self) -> FolderStore:
        return FolderStore(self._spark, f"{self.progress}/state")

    @cached_property
    def _name(self) -> str:
        """A unique ID per progress directory, so a new job's batches are not treated as replays."""
        progress_dir = SharedPath(self._spark, self.progress)
        if not progress_dir.last_child("job-*"):
            (progress_dir / f"job-{uuid.uuid4().hex}").write_text("")
        return progress_dir.last_child("job-*")

    @property
    def _last_batch(self) -> BatchId:
        return BatchId(f"{self._name}-end", 0)

    def _has_ended(self) -> bool:
        self._state_store.refresh()
        return self._state_store.holds(self._last_batch)

    def _start(self, **trigger_options) -> StreamingQuery:
        if self._has_ended():
            raise RuntimeError(
                f"the input of the job in {self.progress} was declared ended"
            )
        writer = self.source.writeStream.foreachBatch(self._run_batch).trigger(
            **trigger_options
        )
        with using_settings(self._spark, _missing_defaults(self._spark)):
            return writer.start(
                outputMode=self.output_mode, checkpointLocation=self._checkpoint
            )

    def _run_batch(self, df: DataFrame, batch_number: int) -> None:
        if self.stateful_source:
            df = materialize(df)
        batch_id = BatchId(self._name, batch_number)
        if not self._state_store.holds(batch_id):
            state = State(self._state_store)
            with scratch_scope():
                writes = list(self.step(df, state))
                if state.out_of_turn:
                    _log.warning(
                        "batch %d has rows out of order; see the table set_aside",
                        batch_number,
                    )
                    writes.append(
                        self.set_aside.append(
                            reduce(DataFrame.union, state.out_of_turn)
                        )
                    )
                self._commit(writes, state, batch_id)
            _log.info(
                "committed batch %d of the job in %s", batch_number, self.progress
            )

    def _commit(self, writes: Sequence[Write], state: State, batch_id: BatchId) -> None:
        """Compute output and state concurrently, but publish the output before the state."""
        store = self._state_store

        def commit_output() -> None:
            if writes:
                self.output.commit(writes, batch_id if self.exactly_once else None)

        if not (state.writes or state.values):
            commit_output()
            return
        with ExitStack() as cleanup:

            def stage_state() -> StagedCommit:
                staged = store.stage(state.writes)
                cleanup.callback(store.release, staged)
                return staged.with_notes(state.notes)

            staged_state, _ = run_concurrently(
                self._spark, [stage_state, commit_output]
            )
            store.publish(staged_state, batch_id)
        store.drop_superseded()


def _missing_defaults(spark: SparkSession) -> dict[str, str]:
    defaults = dict(STATE_STORE_DEFAULTS)
    if is_single_machine(spark):
        defaults["spark.sql.shuffle.partitions"] = str(
            spark.sparkContext.defaultParallelism
        )
    return {
        name: value
        for name, value in defaults.items()
        if spark.conf.get(name, None) is None
    }
