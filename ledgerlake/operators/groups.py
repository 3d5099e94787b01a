"""Per-group window calculations that handle skewed groups too large for one task.

A window shuffles all rows of a key to one task. That is the cheapest plan for nearly every
merchant, account or transaction id, but does not scale for the few hot keys that hold a large
share of the ledger. :func:`apply_per_group` therefore runs a calculation in two ways: with plain
windows for regular groups, and distributed across partitions for hot ones. Both are exact.
"""

from abc import ABC, abstractmethod
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from ledgerlake.operators.joins import lookup_join, null_safe_lookup_join
from ledgerlake.operators.skew import find_hot_keys, max_rows_per_task
from ledgerlake.storage.scratch import materialize

Order = Sequence[Column | str]


class GroupOperations(ABC):
    """Window-style operations that add columns computed over the rows sharing the same keys."""

    def __init__(self, keys: Sequence[str]):
        self.keys = list(keys)

    @abstractmethod
    def with_totals(self, rows: DataFrame, **aggregates: Column) -> DataFrame:
        """Add aggregates computed over each row's entire group."""

    @abstractmethod
    def with_running_sums(
        self, rows: DataFrame, order_by: Order, **values: Column
    ) -> DataFrame:
        """Add cumulative sums of non-null values within each group, including the current row."""

    @abstractmethod
    def with_neighbours(
        self, rows: DataFrame, order_by: Order, **offset_specs: tuple[Column | str, int]
    ) -> DataFrame:
        """Add lag/lead columns: ``(value, -1)`` reads the previous row, ``(value, 1)`` the next.

        The result is null if the offset falls outside the group. ``order_by`` must not have ties.
        """

    @abstractmethod
    def with_middle(self, rows: DataFrame, value: str) -> DataFrame:
        """Add ``group_size`` and the two values whose mean is the median of a non-null column.

        The values are ``lower_middle`` and ``upper_middle``, which are equal if the size is odd.
        """

    @abstractmethod
    def only(self, rows: DataFrame, keys_df: DataFrame) -> DataFrame:
        """Keep the groups whose non-null keys are in ``keys_df``, which has one row per group."""


class WindowedGroupOperations(GroupOperations):
    """Operations for groups that fit in one task. All calculations share a single shuffle."""

    def with_totals(self, rows, **aggregates):
        window = Window.partitionBy(*self.keys)
        return rows.withColumns(
            {name: agg.over(window) for name, agg in aggregates.items()}
        )

    def with_running_sums(self, rows, order_by, **values):
        window = self._in_order(order_by).rowsBetween(Window.unboundedPreceding, 0)
        return rows.withColumns(
            {name: F.sum(value).over(window) for name, value in values.items()}
        )

    def with_neighbours(self, rows, order_by, **offset_specs):
        window = self._in_order(order_by)
        return rows.withColumns(
            {
                name: F.lag(value, -offset).over(window)
                for name, (value, offset) in offset_specs.items()
            }
        )

    def with_middle(self, rows, value):
        window = self._in_order([value])
        full_window = window.rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing
        )
        ranked = rows.withColumns(
            {
                "_rank": F.row_number().over(window),
                "group_size": F.count("*").over(full_window),
            }
        )
        return self.with_totals(ranked, **_median_aggregates(value)).drop("_rank")

    def only(self, rows, keys_df):
        return rows.join(keys_df, self.keys, "left_semi")

    def _in_order(self, order_by: Order) -> WindowSpec:
        return Window.partitionBy(*self.keys).orderBy(*order_by)


class SlicedGroupOperations(GroupOperations):
    """Operations for groups of any size.

    Each group is range-partitioned into slices of roughly equal size. Calculations run within
    each slice, and only per-slice aggregates or boundary rows are combined across slices.
    """

    def with_totals(self, rows, **aggregates):
        return self._attach(rows, self._aggregate(rows, aggregates), self.keys)

    def with_running_sums(self, rows, order_by, **values):
        # Range boundaries are sampled, so materialize the slices before reading them twice.
        sliced = materialize(self._slice(rows.withColumns(values), order_by))
        slice_keys = [*self.keys, "_slice"]
        prior_slices = (
            Window.partitionBy(*self.keys)
            .orderBy("_slice")
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        prefix_sums = [
            F.coalesce(F.sum(F.sum(name)).over(prior_slices), F.lit(0))
            for name in values
        ]
        offsets = sliced.groupBy(slice_keys).agg(
            F.struct(*map(Column.alias, prefix_sums, values)).alias("_offset")
        )
        local_sums = WindowedGroupOperations(slice_keys).with_running_sums(
            sliced, order_by, **{name: F.col(name) for name in values}
        )
        return (
            self._attach(local_sums, offsets, slice_keys)
            .withColumns(
                {name: F.col(name) + F.col("_offset")[name] for name in values}
            )
            .drop("_slice", "_offset")
        )

    def with_neighbours(self, rows, order_by, **offset_specs):
        max_offset = max(abs(offset) for _, offset in offset_specs.values())
        # Wrap each value in a struct to distinguish "no such row in this slice" from a null value.
        wrapped_specs = {
            name: (F.named_struct(F.lit("value"), value), offset)
            for name, (value, offset) in offset_specs.items()
        }
        local_neighbours = WindowedGroupOperations(
            [*self.keys, "_slice"]
        ).with_neighbours(
            self._slice(rows, order_by),
            order_by,
            _behind=("_slice", -max_offset),
            _ahead=("_slice", max_offset),
            **wrapped_specs,
        )
        # Move the boundary rows of all slices into one null slice to resolve their cross-slice
        # neighbours. Interior rows keep their slice.
        is_interior = F.isnotnull("_behind") & F.isnotnull("_ahead")
        regrouped = local_neighbours.withColumn(
            "_slice", F.when(is_interior, F.col("_slice"))
        )
        boundary_window = Window.partitionBy(*self.keys, "_slice").orderBy(*order_by)
        neighbour_cols = {
            name: F.coalesce(name, F.lag(value, -offset).over(boundary_window))["value"]
            for name, (value, offset) in wrapped_specs.items()
        }
        return regrouped.withColumns(neighbour_cols).drop("_slice", "_behind", "_ahead")

    def with_middle(self, rows, value):
        value_counts = rows.groupBy(*self.keys, value).count()
        ranked = self.with_running_sums(value_counts, [value], _rank=F.col("count"))
        with_size = self.with_totals(ranked, group_size=F.max("_rank"))
        aggregates = {"group_size": F.max("group_size"), **_median_aggregates(value)}
        return self._attach(rows, self._aggregate(with_size, aggregates), self.keys)

    def only(self, rows, keys_df):
        return lookup_join(
            rows, materialize(keys_df.select(self.keys)), self.keys, "left_semi"
        )

    def _slice(self, rows: DataFrame, order_by: Order) -> DataFrame:
        partitioned = rows.repartitionByRange(*self.keys, *order_by)
        return partitioned.withColumn("_slice", F.spark_partition_id())

    def _aggregate(self, rows: DataFrame, aggregates: dict[str, Column]) -> DataFrame:
        return rows.groupBy(self.keys).agg(
            *(agg.alias(name) for name, agg in aggregates.items())
        )

    @staticmethod
    def _attach(rows: DataFrame, summary: DataFrame, keys: Sequence[str]) -> DataFrame:
        return null_safe_lookup_join(rows, materialize(summary), keys, "inner")


def _median_aggregates(value: str) -> dict[str, Column]:
    """Return aggregates that select the two middle values, given each value's highest ``_rank``."""
    twice_rank = F.col("_rank") * F.lit(2).cast("long")
    group_size = F.col("group_size")
    return {
        "lower_middle": F.min(F.when(twice_rank >= group_size, F.col(value))),
        "upper_middle": F.min(F.when(twice_rank > group_size, F.col(value))),
    }


def apply_per_group(
    rows: DataFrame,
    keys: Sequence[str],
    transform: Callable[[DataFrame, GroupOperations], DataFrame],
) -> DataFrame:
    """Apply a transformation to each group independently, processing hot keys separately.

    ``transform`` receives complete groups and the :class:`GroupOperations` to use on them.
    ``rows`` is read more than once, so it should come directly from a materialized table.
    """

    def apply_windowed(df: DataFrame) -> DataFrame:
        return transform(df.repartition(*keys), WindowedGroupOperations(keys))

    hot_keys = find_hot_keys(rows, keys)
    if hot_keys is None:
        return apply_windowed(rows)
    regular_df, hot_df = hot_keys.split(rows)
    return apply_windowed(regular_df).unionByName(
        transform(hot_df, SlicedGroupOperations(keys))
    )


def get_global_operations(rows: DataFrame) -> GroupOperations:
    """Return operations over an entire materialized table, single-task only if its count is low."""
    row_count = rows.count()
    return (
        WindowedGroupOperations([])
        if row_count <= max_rows_per_task(rows, row_count)
        else SlicedGroupOperations([])
    )


def with_row_number(
    rows: DataFrame, order_by: Order, name: str = "position"
) -> DataFrame:
    """Add a global 1-based row number to a materialized table of any size."""
    return get_global_operations(rows).with_running_sums(
        rows, order_by, **{name: F.lit(1)}
    )
