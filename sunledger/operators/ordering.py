"""Ranks, running totals and exact quantiles within groups that are too large for one task.

A window function processes an entire group in one task. To avoid that, rows are first range-partitioned by
(group, order) into slices of similar size. The window is evaluated within each slice, then combined with
pre-aggregated results from the group's other slices, using a summary with one row per slice.
"""

from collections.abc import Sequence
from dataclasses import dataclass, replace
from typing import Literal, Self

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sunledger.sources.workspace import stage

AggregateFunction = Literal["sum", "min", "max"]

_COMBINE_SQL = {
    "sum": "coalesce({}, 0) + coalesce({}, 0)",
    "min": "least({}, {})",
    "max": "greatest({}, {})",
}


@dataclass(frozen=True)
class WindowAggregate:
    """An aggregate of the SQL expression `value` over a window frame of preceding or following rows."""

    fold: AggregateFunction
    value: str
    direction: Literal["ASC", "DESC"]
    end: str


def agg_preceding(agg_func: AggregateFunction, value_sql: str) -> WindowAggregate:
    """Define an aggregate over the group's preceding rows, excluding the current row."""
    return WindowAggregate(agg_func, value_sql, "ASC", "1 PRECEDING")


def agg_cumulative(agg_func: AggregateFunction, value_sql: str) -> WindowAggregate:
    """Define an aggregate over the group's preceding rows and the current row."""
    return WindowAggregate(agg_func, value_sql, "ASC", "CURRENT ROW")


def agg_following(agg_func: AggregateFunction, value_sql: str) -> WindowAggregate:
    """Define an aggregate over the group's following rows, excluding the current row."""
    return WindowAggregate(agg_func, value_sql, "DESC", "1 PRECEDING")


@dataclass(frozen=True)
class OrderedGroups:
    """Rows in ascending order within each group, with large groups range-partitioned into slices."""

    _sliced: DataFrame
    _group: Sequence[str]
    _order: Sequence[str]

    @classmethod
    def of(
        cls, df: DataFrame, group_cols: Sequence[str], order_cols: Sequence[str]
    ) -> Self:
        """Range-partition rows into slices. Empty `group_cols` means a single group; ties are ordered arbitrarily."""
        if not group_cols:
            df = df.withColumn("_whole", F.lit(0))
            group_cols = ["_whole"]
        # Including the input partition ID in the range key lets duplicate rows span slices.
        partitioned_df = df.withColumn(
            "_slice", F.spark_partition_id()
        ).repartitionByRange(*group_cols, *order_cols, "_slice")
        # Range bounds are resampled on each evaluation, so stage the result to keep the slices stable.
        return cls(
            stage(partitioned_df.withColumn("_slice", F.spark_partition_id())),
            group_cols,
            order_cols,
        )

    @property
    def rows(self) -> DataFrame:
        """The DataFrame with all columns added so far, excluding internal ones."""
        return self._sliced.drop("_slice", "_whole")

    def where(self, condition: str) -> Self:
        """Filter rows without repartitioning."""
        return replace(self, _sliced=self._sliced.where(condition))

    def running(self, **aggregates: WindowAggregate) -> Self:
        """Add one column per window aggregate. For an empty frame, sum is 0 and min and max are null."""
        join_condition = " AND ".join(
            f"{column} <=> _of_{column}" for column in self._part
        )
        # Only a slice's first and last groups can span other slices, so at most two rows per slice are broadcast.
        joined_df = self._sliced.join(
            F.broadcast(self._from_other_slices(aggregates)),
            F.expr(join_condition),
            "left",
        )
        result_exprs = []
        for name, agg in aggregates.items():
            within_slice_sql = f"{agg.fold}({agg.value}) {_over_clause(self._part, self._order, agg.direction, agg.end)}"
            result_exprs.append(
                f"{_COMBINE_SQL[agg.fold].format(f'_carried_{name}', within_slice_sql)} AS {name}"
            )
        return replace(
            self, _sliced=joined_df.selectExpr(*self._sliced.columns, *result_exprs)
        )

    @property
    def _part(self) -> list[str]:
        return ["_slice", *self._group]

    def _from_other_slices(self, aggregates: dict[str, WindowAggregate]) -> DataFrame:
        per_slice_df = self._sliced.groupBy(*self._part).agg(
            *(
                F.expr(f"{agg.fold}({agg.value}) AS {name}")
                for name, agg in aggregates.items()
            )
        )
        cross_slice_exprs = (
            f"{agg.fold}({name}) {_over_clause(self._group, ['_slice'], agg.direction, '1 PRECEDING')} AS _carried_{name}"
            for name, agg in aggregates.items()
        )
        cross_slice_df = per_slice_df.selectExpr(
            *(f"{column} AS _of_{column}" for column in self._part), *cross_slice_exprs
        )
        return cross_slice_df.where(
            " OR ".join(f"_carried_{name} IS NOT NULL" for name in aggregates)
        )


def _over_clause(
    partition_cols: Sequence[str],
    order_cols: Sequence[str],
    direction: str,
    frame_end: str,
) -> str:
    order_sql = ", ".join(f"{column} {direction}" for column in order_cols)
    return f"OVER (PARTITION BY {', '.join(partition_cols)} ORDER BY {order_sql} ROWS BETWEEN UNBOUNDED PRECEDING AND {frame_end})"


def values_at_positions(
    df: DataFrame, group_cols: Sequence[str], value_col: str, **positions: str
) -> DataFrame:
    """Return each group's row count `n` and the exact values at the given positions in ascending order.

    Each position is a 1-based SQL expression in terms of `n`, such as `(n + 1) DIV 2`.
    """
    histogram = df.groupBy(*group_cols, value_col).agg(F.expr("count(*) AS copies"))
    ranked_groups = OrderedGroups.of(histogram, group_cols, [value_col]).running(
        below=agg_preceding("sum", "copies"), above=agg_following("sum", "copies")
    )
    value_exprs = (
        F.expr(
            f"max({value_col}) FILTER (WHERE {position} BETWEEN below + 1 AND below + copies) AS {name}"
        )
        for name, position in positions.items()
    )
    counts_df = ranked_groups.rows.withColumn("n", F.expr("below + copies + above"))
    return counts_df.groupBy(*group_cols).agg(F.expr("max(n) AS n"), *value_exprs)


def exact_median(df: DataFrame, group_cols: Sequence[str], value_col: str) -> DataFrame:
    """Return each group's row count `n` and exact `median`, averaging the two middle values when `n` is even."""
    middle_values = values_at_positions(
        df, group_cols, value_col, lower="(n + 1) DIV 2", upper="n DIV 2 + 1"
    )
    return middle_values.selectExpr(*group_cols, "n", "(lower + upper) / 2 AS median")
