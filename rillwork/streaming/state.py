"""Table-backed job state that persists between micro-batches.

Jobs use Spark's state store for aggregation and deduplication, where it works well. However, it
would force an order-sensitive operator to process each key in a single Python call. Storing state
in a table lets the regular batch operator run on the state and the new rows, so execution stays
in the JVM and hot keys can be split.
"""

from collections.abc import Sequence
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql.types import StructType

from rillwork.sinks.folder import FolderStore
from rillwork.sinks.store import Table, Write


class State:
    """The state as of the last committed micro-batch, plus the current batch's pending changes.

    Changes are published after the batch's output, so a replayed batch reads the same state as
    its first attempt did. `values` holds small JSON values, such as watermarks and timestamps.
    """

    def __init__(self, store: FolderStore, input_ended: bool = False):
        metadata = store.notes()
        self._store = store
        self._tables: dict[str, Any] = dict(metadata.get("tables", {}))
        self.values: dict[str, Any] = dict(metadata.get("values", {}))
        self.input_ended = input_ended
        self.writes: list[Write] = []
        self.out_of_turn: list[DataFrame] = []

    @property
    def notes(self) -> dict[str, Any]:
        """The metadata to persist for the next batch: table definitions and `values`."""
        return {"tables": self._tables, "values": self.values}

    @property
    def holds_output(self) -> bool:
        """Whether the step needs a final empty batch to flush its output when the input ends."""
        return self.values.get("holds_output", False)

    def hold_output(self) -> None:
        """Record that output is buffered in state until more input arrives or the input ends."""
        self.values["holds_output"] = True

    def set_aside(self, rows: DataFrame | None) -> None:
        """Quarantine source rows the step cannot process, to be written with the batch's output."""
        if rows is not None:
            self.out_of_turn.append(rows)

    def read(self, name: str, matching: DataFrame | None = None) -> DataFrame | None:
        """Read a table, optionally only the keys in `matching`. Return None if never written."""
        if name not in self._tables:
            return None
        definition = self._tables[name]
        table = Table(
            name, StructType.fromJson(definition["schema"]), definition["key"]
        )
        return self._store.read(table, matching)

    def replace(self, name: str, rows: DataFrame) -> None:
        """Overwrite the table with `rows`. This suits high-churn state."""
        self.writes.append(self._declare(name, rows).replace(rows))

    def upsert(
        self,
        name: str,
        rows: DataFrame,
        key_cols: Sequence[str],
        retain: Column | None = None,
    ) -> None:
        """Upsert rows by `key_cols`. Rows that do not satisfy `retain` are eventually dropped."""
        self.writes.append(self._declare(name, rows, key_cols).upsert(rows, retain))

    def append(self, name: str, rows: DataFrame, retain: Column) -> None:
        """Append rows to a log table. Rows that do not satisfy `retain` are eventually dropped."""
        self.writes.append(self._declare(name, rows).append(rows, retain))

    def _declare(
        self, name: str, rows: DataFrame, key_cols: Sequence[str] = ()
    ) -> Table:
        if any(write.table.name == name for write in self.writes):
            raise ValueError(
                f"two operators of one job both keep their state in {name}"
            )
        if name in self._tables and self._tables[name]["key"] != list(key_cols):
            raise ValueError(
                f"the job has changed too much to continue from its saved {name}"
            )
        self._tables[name] = {"schema": rows.schema.jsonValue(), "key": list(key_cols)}
        return Table(name, rows.schema, key_cols)
