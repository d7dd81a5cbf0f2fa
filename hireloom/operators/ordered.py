"""Skew-tolerant row numbers, running totals and lag/lead over groups of any size.

A regular window sends a whole group to one task. Here, hot groups (those with a large share of the
table) are range-partitioned into slices by sort order. Windows run within each slice, and values that
cross slice boundaries come from a summary with one row per slice. Other groups use a regular window.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Row, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    greatest,
    lit,
    max_by,
    min_by,
    struct,
    unix_micros,
    zeroifnull,
)

from hireloom.operators import skew
from hireloom.operators.skew import sample_key_distribution
from hireloom.runtime import checkpoint, observe_row_count, stage_with_count


@dataclass(frozen=True)
class SlicedWindowFunction:
    """A window function decomposed into four steps so that it can be computed per slice."""

    inside: Callable[[WindowSpec], Column]
    summarize: Callable[[Column], Column]
    carry: Callable[[Column, WindowSpec], Column]
    combine: Callable[[Column, Column], Column]


def row_number() -> SlicedWindowFunction:
    """Number the rows of each group consecutively, starting at 1."""
    return SlicedWindowFunction(
        F.row_number().over, lambda _: count("*"), _sum_preceding_rows, _add
    )


def sum_before(value: Column) -> SlicedWindowFunction:
    """Sum an integer or boolean `value` over the preceding rows of the group."""
    value = value.cast("bigint")
    return SlicedWindowFunction(
        lambda rows: _sum_preceding_rows(value, rows),
        lambda _: F.sum(value),
        _sum_preceding_rows,
        _add,
    )


def max_before(value: Column) -> SlicedWindowFunction:
    """Compute the maximum `value` over the preceding rows of the group, or null if there is none."""

    def max_preceding_rows(column: Column, rows: WindowSpec) -> Column:
        return F.max(column).over(rows.rowsBetween(Window.unboundedPreceding, -1))

    return SlicedWindowFunction(
        lambda rows: max_preceding_rows(value, rows),
        lambda _: F.max(value),
        max_preceding_rows,
        greatest,
    )


def group_sum(value: Column) -> SlicedWindowFunction:
    """Sum an integer `value` over the whole group."""

    def sum_all_rows(column: Column, rows: WindowSpec) -> Column:
        frame = rows.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
        return F.sum(column).over(frame)

    return SlicedWindowFunction(
        lambda rows: sum_all_rows(value, rows),
        lambda _: F.sum(value),
        sum_all_rows,
        lambda inside, carried: coalesce(carried, inside),
    )


def lag(value: Column) -> SlicedWindowFunction:
    """Get the previous row's `value`, or null for a group's first row. `value` must be non-null."""
    return _offset_function(value, F.lag, max_by)


def lead(value: Column) -> SlicedWindowFunction:
    """Get the next row's `value`, or null for a group's last row. `value` must be non-null."""
    return _offset_function(value, F.lead, min_by)


def _offset_function(
    value: Column, offset_fn: Callable, boundary_agg: Callable
) -> SlicedWindowFunction:
    return SlicedWindowFunction(
        offset_fn(value).over,
        lambda sort_key: boundary_agg(value, sort_key),
        lambda boundary_value, summary_window: offset_fn(boundary_value).over(
            summary_window
        ),
        coalesce,
    )


def _sum_preceding_rows(value: Column, rows: WindowSpec) -> Column:
    return F.sum(value).over(rows.rowsBetween(Window.unboundedPreceding, -1))


def _add(inside: Column, carried: Column) -> Column:
    return zeroifnull(inside.cast("bigint")) + zeroifnull(carried.cast("bigint"))


class OrderedGroups:
    """A skew-tolerant window partitioned by `keys` and sorted by `order_by`; global if there are no keys.

    `guide` is sampled to choose the slice boundaries. It can be any cheap DataFrame that has the key
    and order columns and is distributed like the rows to annotate; pass its row count as `total` if
    known. Key and order columns must be non-null and together identify each row uniquely. Order
    columns must be integers or timestamps.
    """

    def __init__(
        self,
        guide: DataFrame,
        keys: Sequence[str],
        order_by: Sequence[str],
        total: int | None = None,
    ):
        self._keys = list(keys)
        self._order = list(order_by)
        self._spread = sample_key_distribution(
            guide,
            keys,
            [_numeric_sort_key(guide, name) for name in order_by],
            total=total,
        )

    def annotate(
        self,
        rows: DataFrame,
        *,
        also_by: Sequence[str] = (),
        stored: bool = False,
        **columns: SlicedWindowFunction,
    ) -> DataFrame:
        """Add one column to `rows` for each window function in `columns`.

        `also_by` lists additional partition keys. Hot groups are read twice, so `rows` is checkpointed
        first unless `stored` indicates that it is already materialized.
        """
        keys = [*self._keys, *also_by]
        if not self._spread.hot_hashes:
            group_window = Window.partitionBy(*keys).orderBy(*self._order)
            return rows.withColumns(
                {
                    name: fn.combine(fn.inside(group_window), lit(None))
                    for name, fn in columns.items()
                }
            )
        rows = rows if stored else checkpoint(rows)
        sliced_df = rows.withColumn("_slice", self._spread.slice_number())
        slice_window = Window.partitionBy(*keys, "_slice").orderBy(*self._order)
        partial_df = sliced_df.withColumns(
            {name: fn.inside(slice_window) for name, fn in columns.items()}
        )
        joined_df = partial_df.join(
            self._carried(sliced_df, keys, columns), [*keys, "_slice"], "left"
        )
        combined_cols = (
            fn.combine(col(name), col(f"_{name}")).alias(name)
            for name, fn in columns.items()
        )
        return joined_df.select(*rows.columns, *combined_cols)

    def _carried(
        self,
        sliced_df: DataFrame,
        keys: list[str],
        columns: dict[str, SlicedWindowFunction],
    ) -> DataFrame:
        """Compute the values that each slice of a hot group carries over from the group's other slices."""
        sort_key = struct(*self._order)
        summary_df = (
            sliced_df.filter(self._spread.is_hot())
            .groupBy(*keys, "_slice")
            .agg(*(fn.summarize(sort_key).alias(name) for name, fn in columns.items()))
        )
        # One row per slice is small enough for a single task. Without keys, all slices share one partition.
        summary_window = Window.partitionBy(*keys or [col("_slice") >= 0]).orderBy(
            "_slice"
        )
        carried_cols = (
            fn.carry(col(name), summary_window).alias(f"_{name}")
            for name, fn in columns.items()
        )
        return summary_df.select(*keys, "_slice", *carried_cols)


def _numeric_sort_key(rows: DataFrame, col_name: str) -> Column:
    return (
        unix_micros(col_name)
        if dict(rows.dtypes)[col_name] == "timestamp"
        else col(col_name)
    )


def add_row_numbers(
    rows: DataFrame,
    order_by: Sequence[str],
    output_col: str,
    within: Sequence[str] = (),
) -> DataFrame:
    """Add 1-based row numbers as `output_col`, partitioned by `within` and sorted by `order_by`."""
    rows, get_row_count = observe_row_count(rows)
    rows = checkpoint(rows)
    groups = OrderedGroups(rows, within, order_by, get_row_count())
    return groups.annotate(rows, stored=True, **{output_col: row_number()})


def get_nth_key(rows: DataFrame, order_by: Sequence[str], n: int) -> Row | None:
    """Return the sort key of the `n`-th row (1-based), of the last row if there are fewer, or None if empty.

    Only the `order_by` columns are shuffled. For a large `n`, keys are counted per range first, so only
    the range that contains the row is sent to a single task.
    """
    keys_df = rows.select(*order_by)
    if n > skew.SMALL_GROUP_ROWS:
        keys_df, total = stage_with_count(keys_df)
        range_col = sample_key_distribution(
            keys_df,
            (),
            [_numeric_sort_key(keys_df, name) for name in order_by],
            total=total,
        ).slice_number()
        n = min(n, total)
        for range_id, range_size in sorted(
            keys_df.select(range_col.alias("range")).groupBy("range").count().collect()
        ):
            if n <= range_size:
                keys_df = keys_df.filter(range_col == range_id)
                break
            n -= range_size
    return (
        keys_df.orderBy(*order_by)
        .limit(max(n, 0))
        .agg(F.max(struct(*order_by)))
        .first()[0]
    )


def sort_for_write(
    rows: DataFrame, order_by: Sequence[str], num_partitions: int | None = None
) -> DataFrame:
    """Range-partition and sort `rows` so that the written part files, in filename order, follow `order_by`.

    If `num_partitions` is omitted, Spark chooses it based on the data size.
    """
    partitioned_df = (
        rows.repartitionByRange(num_partitions, *order_by)
        if num_partitions
        else rows.repartitionByRange(*order_by)
    )
    return partitioned_df.sortWithinPartitions(*order_by)


def split_into_ranges(
    rows: DataFrame, split_col: str, max_ranges: int
) -> list[DataFrame]:
    """Split `rows` into at most `max_ranges` similarly sized ranges of the non-null column `split_col`."""
    if max_ranges < 1:
        raise ValueError(f"at least one load is needed, not {max_ranges}")
    sort_key = _numeric_sort_key(rows, split_col)
    range_dfs = []
    for boundary in sorted(
        {
            split_point[1]
            for split_point in sample_key_distribution(
                rows, (), [sort_key], slices=max_ranges
            ).cuts
        }
    ):
        range_dfs.append(rows.filter(sort_key < boundary))
        rows = rows.filter(sort_key >= boundary)
    return [*range_dfs, rows]
