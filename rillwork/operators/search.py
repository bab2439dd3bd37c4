"""Forward searches: match each probe row to the first later qualifying candidate with its key.

All searches avoid joining a probe to every candidate for its key, and all split hot keys.
"""

import operator
from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rillwork.functions.expressions import quoted
from rillwork.operators.threshold_scan import ThresholdScan
from rillwork.plans.scratch import materialize, materialize_as_table
from rillwork.plans.slicing import IS_HOT, SLICE
from rillwork.plans.timeline import PRECEDING_ROWS_FRAME, Timeline

COMPARISONS = {"<": operator.lt, "<=": operator.le, ">": operator.gt, ">=": operator.ge}

# Candidates are fetched in blocks. The search range per probe grows on each pass, up to a cap.
_BLOCK_ROWS = 16
_SEARCH_RANGE_GROWTH = 8
_STEADY_SEARCH_RANGE = 2**20


@dataclass(frozen=True)
class ForwardSearch:
    """Searches that return one row per probe, with its match in the struct column `result`.

    `after` and `origin` are SQL expressions for two probe structs containing the `order`
    fields. The search starts after `after`; `origin` identifies the probe within its key.
    """

    probes: DataFrame
    candidates: DataFrame
    keys: Sequence[str]
    order: Sequence[str]
    after: str
    origin: str
    result: str = "found"

    def first(self) -> DataFrame:
        """Find the first candidate after each probe."""
        return self._answers(self._timeline().following(_event="_event").rows)

    def first_beyond(
        self, value: Column, comparison: str, threshold: Column
    ) -> DataFrame:
        """Find the first later candidate whose `value` passes `comparison` against `threshold`.

        `threshold` is evaluated on the probe. The cost per probe is logarithmic, regardless of
        how many candidates are skipped.
        """
        upward = comparison.startswith(">")
        inclusive = comparison.endswith("=")
        timeline = self._timeline(value, threshold)
        scan = ThresholdScan(upward, inclusive, *_slice_extremes(timeline, upward))
        grouped_df = timeline.sorted_groups("_opens_group").select(
            "_opens_group", SLICE, *self._origin_columns, "_value", "_probe", "_event"
        )
        scanned_df = grouped_df.mapInArrow(scan, grouped_df.schema.toNullable())
        if not timeline.hot_ranges:
            return self._answers(scanned_df)

        # After the scan, a probe has a slice ID only if its match is in a later slice.
        scanned_df = materialize(scanned_df)
        cross_slice_df = self._answer_from_slice_start(
            scanned_df.where(f"{SLICE} IS NOT NULL"), scan
        )
        return self._answers(scanned_df.where(f"{SLICE} IS NULL")).union(
            self._answers(cross_slice_df)
        )

    def first_satisfying(self, condition: Column, in_range: Column) -> DataFrame:
        """Find the first later candidate matching an arbitrary condition on the probe and `result`.

        The search stops at the first candidate that is not `in_range`. Each pass tests the next
        range of candidates for the pending probes and then widens the range, so the cost is
        proportional to the number of candidates that actually have to be skipped.
        """
        ranked_df = materialize(
            self._timeline().running_sum(_rank="int(_probe IS NULL)").rows
        )
        candidates_df = ranked_df.where("_probe IS NULL").selectExpr(
            *[f"{quoted(key)} AS _key{i}" for i, key in enumerate(self.keys)],
            "_rank",
            f"_event AS {quoted(self.result)}",
        )
        pending_df = ranked_df.where("_probe IS NOT NULL").selectExpr(
            "_probe.*", *self._origin_columns, "_rank AS _tested"
        )
        result_dfs, search_range = [], _BLOCK_ROWS
        while not result_dfs or not pending_df.isEmpty():
            tested_df = self._test_next(
                pending_df, candidates_df, search_range, condition, in_range
            )
            result_dfs.append(self._answers(tested_df.where("NOT _goes_on")))
            pending_df = tested_df.where("_goes_on").selectExpr(
                "_probe.*",
                *self._origin_columns,
                f"_tested + {search_range} AS _tested",
            )
            search_range = min(
                search_range * _SEARCH_RANGE_GROWTH, _STEADY_SEARCH_RANGE
            )
        return reduce(DataFrame.union, result_dfs)

    @property
    def _origin_columns(self) -> list[str]:
        return [f"_origin{i}" for i in range(len(self.order))]

    def _timeline(
        self, value: Column | None = None, threshold: Column | None = None
    ) -> Timeline:
        """Union candidates and probes into one timeline. On ties, candidates sort first."""
        value_cols, threshold_cols = (
            [] if col is None else [col.alias("_value")] for col in (value, threshold)
        )
        events_df = self.candidates.select(
            *self.keys, *self.order, F.struct("*").alias("_event"), *value_cols
        )
        fields = [quoted(name) for name in self.order]
        probes_df = self.probes.select(
            *self.keys,
            *[F.expr(f"{self.after}.{field} AS {field}") for field in fields],
            *[
                F.expr(f"{self.origin}.{field} AS _origin{i}")
                for i, field in enumerate(fields)
            ],
            F.struct("*").alias("_probe"),
            *threshold_cols,
        )
        combined_df = events_df.unionByName(probes_df, allowMissingColumns=True)
        return Timeline.of(combined_df, self.keys, [*self.order, *self._origin_columns])

    def _answers(self, df: DataFrame) -> DataFrame:
        probes_df = df.where("_probe IS NOT NULL")
        return probes_df.selectExpr("_probe.*", f"_event AS {quoted(self.result)}")

    def _answer_from_slice_start(self, df: DataFrame, scan: ThresholdScan) -> DataFrame:
        """Match probes whose search resumes at the start of a slice.

        Only a candidate that sets a new running max (or min) in the slice can match, and those
        are ordered by value. The match is therefore the nearest one past the threshold, which a
        timeline ordered by value finds in parallel even if all probes target the same slice.
        """
        agg_func, comparison = ("max", ">") if scan.upward else ("min", "<")
        order_sql = ", ".join(f"_event.{quoted(name)}" for name in self.order)
        extreme_sql = f"{agg_func}(_value) OVER (PARTITION BY {SLICE} ORDER BY {order_sql} {PRECEDING_ROWS_FRAME})"
        extremes_df = (
            df.where("_probe IS NULL")
            .withColumn("_best", F.expr(extreme_sql))
            .where(f"_best IS NULL OR _value {comparison} _best")
            .drop("_best")
        )
        # Break ties so that a probe matches an equal value only if the comparison is inclusive.
        tiebreaker = 1 if scan.inclusive != scan.upward else -1
        combined_df = extremes_df.union(
            df.where("_probe IS NOT NULL")
        ).withColumnRenamed(SLICE, "_target")
        combined_df = materialize_as_table(
            combined_df.withColumn("_side", F.expr(f"nvl2(_probe, {tiebreaker}, 0)"))
        )
        value_timeline = Timeline.of(
            combined_df, ["_target"], ["_value", "_side", *self._origin_columns]
        )
        find_nearest = (
            value_timeline.following if scan.upward else value_timeline.preceding
        )
        return find_nearest(_event="_event").rows

    def _test_next(
        self,
        pending_df: DataFrame,
        candidates_df: DataFrame,
        search_range: int,
        condition: Column,
        in_range: Column,
    ) -> DataFrame:
        """Test each probe's next `search_range` candidates; `_goes_on` flags unfinished probes."""
        first_rank = "(_tested + 1)"
        last_rank = f"(_tested + {search_range})"
        blocks = F.expr(
            f"explode(sequence({first_rank} div {_BLOCK_ROWS}, {last_rank} div {_BLOCK_ROWS}))"
        )
        join_conditions = [
            f"{quoted(key)} <=> _key{i}" for i, key in enumerate(self.keys)
        ]
        join_conditions += [
            f"_block = _rank div {_BLOCK_ROWS}",
            f"_rank BETWEEN {first_rank} AND {last_rank}",
        ]
        is_match = F.coalesce(condition, F.lit(False))
        # Keep the range's last candidate even if it does not match: it signals that more may follow.
        candidate_filter = in_range & (is_match | F.expr(f"_rank = {last_rank}"))
        joined_df = pending_df.withColumn("_block", blocks).join(
            candidates_df,
            F.expr(" AND ".join(join_conditions)) & candidate_filter,
            "left",
        )
        outcome = F.struct(
            F.struct(*self.probes.columns).alias("_probe"),
            F.when(is_match, F.col(self.result)).alias("_event"),
            (F.col("_rank").isNotNull() & ~is_match).alias("_goes_on"),
        )
        first_outcome = F.min_by(
            outcome, F.expr(f"coalesce(_rank, {last_rank} + 1)")
        ).alias("_verdict")
        tested_df = joined_df.groupBy(*self.keys, *self._origin_columns, "_tested").agg(
            first_outcome
        )
        return materialize_as_table(
            tested_df.select(*self._origin_columns, "_tested", "_verdict.*")
        )


def _slice_extremes(
    timeline: Timeline, upward: bool
) -> tuple[pa.ChunkedArray | None, list[int]]:
    """Return each slice's max value (min unless `upward`) and its key's last slice, by slice ID."""
    if not timeline.hot_ranges:
        return None, []
    extreme = (F.max if upward else F.min)("_value").alias("_value")
    candidates_df = timeline.deliveries.where(f"{IS_HOT} AND _probe IS NULL")
    extremes_table = candidates_df.groupBy(SLICE).agg(extreme).toArrow()
    last_slices = [slices[-1] for slices in timeline.hot_ranges for _ in slices]
    row_indices = pc.index_in(
        pa.array(range(len(last_slices)), pa.int32()), extremes_table[SLICE]
    )
    return extremes_table["_value"].take(row_indices), last_slices
