"""Skew-aware window functions over each key's ordered rows.

A plain window sends all rows of a key to one task. A timeline instead evaluates the window per
slice, aggregates each slice of a hot key into one summary row, and combines each slice with the
aggregates of the preceding or following slices. Chained scans share one shuffle and one sort.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, replace
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rillwork.functions.expressions import Expression, as_column, quoted, quoted_list
from rillwork.plans.scratch import materialize_as_table
from rillwork.plans.skew import SLICES_PER_TASK
from rillwork.plans.slicing import HOT_KEY, IS_HOT, SLICE, slice_hot_keys
from rillwork.session import int_setting

# Each scan of a sliced timeline reads its hot-key rows twice, so long chains are materialized
# to truncate the lineage.
_MAX_CHAINED_SCANS = 3

PRECEDING_ROWS_FRAME = "ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"


@dataclass(frozen=True)
class _Scan:
    """SQL templates that define one type of window scan."""

    others: str  # window expression over the other rows of a slice, or the other slices of a key
    summary: str  # aggregate of one slice
    result: str  # combines the row's value with in-slice (`near`) and cross-slice (`far`) results
    minds_copies: bool = False


_RUNNING_SUM = _Scan(
    others=f"sum({{value}}) OVER ({{window}} {PRECEDING_ROWS_FRAME})",
    summary="sum({value})",
    result="coalesce({far}, 0) + coalesce({near}, 0) + coalesce({value}, 0)",
    minds_copies=True,
)
_MAX_BEFORE = _Scan(
    others=f"max({{value}}) OVER ({{window}} {PRECEDING_ROWS_FRAME})",
    summary="max({value})",
    result="greatest({near}, {far})",
)
_PRECEDING = _Scan(
    others=f"last({{value}}) IGNORE NULLS OVER ({{window}} {PRECEDING_ROWS_FRAME})",
    summary="max_by({value}, struct({order})) FILTER (WHERE {value} IS NOT NULL)",
    result="coalesce({near}, {far})",
)
_FOLLOWING = _Scan(
    others="lead({value}) IGNORE NULLS OVER ({window})",
    summary="min_by({value}, struct({order})) FILTER (WHERE {value} IS NOT NULL)",
    result="coalesce({near}, {far})",
)


@dataclass(frozen=True)
class Timeline:
    """Rows ordered within each key. Each scan adds one column per keyword argument.

    `deliveries` includes the slice columns and may contain duplicates until the first scan.
    """

    deliveries: DataFrame
    keys: tuple[str, ...]
    order: tuple[str, ...]
    hot_ranges: tuple[range, ...]
    tasks: int | None
    scans: int = 0
    add_rows: Callable[[DataFrame], DataFrame] | None = None

    @classmethod
    def of(
        cls,
        df: DataFrame,
        keys: Sequence[str],
        order_by: Sequence[str],
        slices_per_task: int = SLICES_PER_TASK,
    ) -> "Timeline":
        """Build a timeline from a deterministic DataFrame. Without keys, ordering is global.

        `order_by` identifies a record within its key: rows that match on both are duplicates
        and count once. Null is a valid key, and nulls sort first.
        """
        sliced = slice_hot_keys(df, keys, order_by, slices_per_task)
        return cls(
            sliced.rows, tuple(keys), tuple(order_by), sliced.ranges, sliced.tasks
        )

    @property
    def rows(self) -> DataFrame:
        """The deduplicated rows, including the columns added by scans."""
        return self._records.drop(HOT_KEY, SLICE)

    @property
    def partitioning(self) -> str:
        """The PARTITION BY clause: one window partition per key, or per slice of a hot key."""
        return f"PARTITION BY {quoted_list(self._groups)}"

    def where(self, condition: Expression) -> "Timeline":
        """Filter rows. If called before the first scan, the filter runs before the shuffle."""
        return replace(self, deliveries=self.deliveries.where(condition))

    def with_columns(self, **values: Expression) -> "Timeline":
        """Add or replace columns other than the key and ordering columns."""
        columns = {name: as_column(value) for name, value in values.items()}
        return replace(self, deliveries=self.deliveries.withColumns(columns))

    def adding_after_shuffle(
        self, add_rows: Callable[[DataFrame], DataFrame]
    ) -> "Timeline":
        """Generate extra rows for unsliced keys between the first scan's shuffle and sort.

        `add_rows` must leave hot-key rows unchanged. The partition count is pinned because AQE
        would size partitions from the shuffled rows alone, giving each task more to sort.
        """
        partitions = int_setting(
            self.deliveries.sparkSession, "spark.sql.shuffle.partitions", 200
        )
        return replace(self, add_rows=add_rows, tasks=self.tasks or partitions)

    def sorted_groups(self, first_row_col: str) -> DataFrame:
        """Return rows clustered and sorted by key and slice, flagging each group's first row."""
        is_first = F.expr(f"row_number() OVER ({self._window}) = 1")
        flagged_df = self._records.withColumn(first_row_col, is_first)
        return flagged_df.sortWithinPartitions(*self._groups, *self.order)

    def sorted_deliveries(self) -> DataFrame:
        """Return rows clustered and sorted by key and slice, with duplicates adjacent."""
        df, cols = self.deliveries, self._groups
        df = df.repartition(self.tasks, *cols) if self.tasks else df.repartition(*cols)
        return df.sortWithinPartitions(*cols, *self.order)

    def running_sum(self, **values: Expression) -> "Timeline":
        """Add a cumulative sum per key, including the current row. Nulls count as zero."""
        return self._scan(_RUNNING_SUM, values)

    def max_before(self, **values: Expression) -> "Timeline":
        """Add the maximum value over the key's preceding rows."""
        return self._scan(_MAX_BEFORE, values)

    def preceding(self, **values: Expression) -> "Timeline":
        """Add the last non-null value from the key's preceding rows."""
        return self._scan(_PRECEDING, values)

    def following(self, **values: Expression) -> "Timeline":
        """Add the first non-null value from the key's following rows."""
        return self._scan(_FOLLOWING, values)

    @property
    def _groups(self) -> tuple[str, ...]:
        return (
            self.keys
            if self.keys and not self.hot_ranges
            else (*self.keys, SLICE, HOT_KEY)
        )

    @property
    def _window(self) -> str:
        return f"{self.partitioning} ORDER BY {quoted_list(self.order)}"

    @cached_property
    def _records(self) -> DataFrame:
        """Deduplicate adjacent rows after the sort, which avoids an extra shuffle."""
        if self.scans:
            return self.deliveries
        over = f"OVER ({self._window})"
        matches_previous = [
            f"{name} <=> lag({name}) {over}" for name in map(quoted, self.order)
        ]
        is_duplicate = " AND ".join([*matches_previous, f"row_number() {over} > 1"])
        # An explicit partition count stops AQE from coalescing the slices.
        df = self.deliveries
        df = df.repartition(self.tasks, *self._groups) if self.tasks else df
        df = self.add_rows(df) if self.add_rows else df
        flagged_df = df.selectExpr("*", f"{is_duplicate} AS _is_copy")
        return flagged_df.where("NOT _is_copy").drop("_is_copy")

    def _scan(self, scan: _Scan, values: Mapping[str, Expression]) -> "Timeline":
        columns = {name: as_column(value) for name, value in values.items()}
        aliases = {name: f"_far{i}" for i, name in enumerate(values)}
        df = self._records.withColumns(columns)
        if self.hot_ranges:
            if self.scans and self.scans % _MAX_CHAINED_SCANS == 0:
                df = materialize_as_table(df)
            # The first scan's slice aggregates need no sort, so compute them from the raw input.
            hot_df = (df if self.scans else self.deliveries.withColumns(columns)).where(
                IS_HOT
            )
            if scan.minds_copies and not self.scans:
                hot_df = hot_df.select(HOT_KEY, SLICE, *self.order, *values).distinct()
            df = df.join(
                F.broadcast(self._from_other_slices(hot_df, scan, aliases)),
                SLICE,
                "left",
            )
        result_exprs = {
            name: scan.result.format(
                value=quoted(name),
                near=scan.others.format(value=quoted(name), window=self._window),
                far=aliases[name] if self.hot_ranges else "NULL",
            )
            for name in values
        }
        df = df.withColumns({name: F.expr(sql) for name, sql in result_exprs.items()})
        return replace(
            self, deliveries=df.drop(*aliases.values()), scans=self.scans + 1
        )

    def _from_other_slices(
        self, df: DataFrame, scan: _Scan, aliases: Mapping[str, str]
    ) -> DataFrame:
        """Return one row per slice with the scan's result over the key's other slices."""
        order_by = quoted_list(self.order)
        window = f"PARTITION BY {HOT_KEY} ORDER BY {SLICE}"
        agg_exprs = [
            F.expr(
                f"{scan.summary.format(value=quoted(name), order=order_by)} AS {alias}"
            )
            for name, alias in aliases.items()
        ]
        window_exprs = [
            f"{scan.others.format(value=alias, window=window)} AS {alias}"
            for alias in aliases.values()
        ]
        return (
            df.groupBy(SLICE, HOT_KEY).agg(*agg_exprs).selectExpr(SLICE, *window_exprs)
        )
