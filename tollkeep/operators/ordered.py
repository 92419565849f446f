"""Skew-tolerant window functions for groups of any size.

A standard window processes an entire group in one task. Here the rows of a hot key are range-partitioned into
contiguous slices. The window is evaluated per slice and then combined with aggregates from the key's other
slices, which gives exactly the same result as a standard window.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from tollkeep.operators.joins import null_safe_join
from tollkeep.operators.skew import HotKeys, repartition_unless_skewed
from tollkeep.runtime import materialize


@dataclass(frozen=True)
class WindowMeasure:
    """A window function that can be computed slice by slice.

    Attributes:
        value: SQL expression for the input.
        over: Applies the function over a window, both to a slice's rows and to a key's slice summaries.
        summary: Aggregates a slice, given the input column and each row's sort key.
        combine: Merges the within-slice result with the cross-slice result.
    """

    value: str
    over: Callable[[Column, WindowSpec], Column]
    summary: Callable[[Column, Column], Column]
    combine: Callable[[Column, Column], Column]


def _preceding_rows_frame(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, -1)


def sum_before(value: str) -> WindowMeasure:
    """Build a measure for the sum of ``value`` over the group's preceding rows, defaulting to 0."""
    return WindowMeasure(
        value,
        over=lambda column, window: F.coalesce(
            F.sum(column).over(_preceding_rows_frame(window)), F.lit(0)
        ),
        summary=lambda column, _: F.sum(column),
        combine=lambda within_slice, cross_slice: within_slice
        + F.coalesce(cross_slice, F.lit(0)),
    )


def max_before(value: str) -> WindowMeasure:
    """Build a measure for the maximum ``value`` in the group's preceding rows."""
    return WindowMeasure(
        value,
        over=lambda column, window: F.max(column).over(_preceding_rows_frame(window)),
        summary=lambda column, _: F.max(column),
        combine=F.greatest,
    )


def last_before(value: str) -> WindowMeasure:
    """Build a measure for the last non-null ``value`` in the group's preceding rows."""
    return WindowMeasure(
        value,
        over=lambda column, window: F.last(column, ignorenulls=True).over(
            _preceding_rows_frame(window)
        ),
        summary=lambda column, sort_key: F.max_by(
            column, F.when(column.isNotNull(), sort_key)
        ),
        combine=F.coalesce,
    )


def first_after(value: str) -> WindowMeasure:
    """Build a measure for the first non-null ``value`` in the group's following rows."""
    ignore_nulls_args = (F.lit(1), F.lit(None), F.lit(True))
    return WindowMeasure(
        value,
        over=lambda column, window: F.call_function(
            "lead", column, *ignore_nulls_args
        ).over(window),
        summary=lambda column, sort_key: F.min_by(
            column, F.when(column.isNotNull(), sort_key)
        ),
        combine=F.coalesce,
    )


def next_value(value: str) -> WindowMeasure:
    """Build a measure for ``value`` in the group's next row. ``value`` must never be null."""
    return WindowMeasure(
        value,
        over=lambda column, window: F.lead(column).over(window),
        summary=F.min_by,
        combine=F.coalesce,
    )


def group_aggregate(agg_func: Callable[[Column], Column], value: str) -> WindowMeasure:
    """Build a measure for ``F.sum``, ``F.min`` or ``F.max`` of ``value`` over the entire group."""
    unbounded_frame = (Window.unboundedPreceding, Window.unboundedFollowing)
    return WindowMeasure(
        value,
        over=lambda column, window: agg_func(column).over(
            window.rowsBetween(*unbounded_frame)
        ),
        summary=lambda column, _: agg_func(column),
        combine=lambda within_slice, cross_slice: F.coalesce(cross_slice, within_slice),
    )


def add_window_measures(
    df: DataFrame, hot_keys: HotKeys, order_by: Sequence[str], **measures: WindowMeasure
) -> DataFrame:
    """Add one column per measure, over a window partitioned by ``hot_keys.keys`` and sorted ascending by ``order_by``.

    ``order_by`` should be unique within a group, because tied rows stay in the same slice.
    """
    if hot_keys:
        return _add_sliced_window_measures(df, hot_keys, order_by, measures)
    window = Window.partitionBy(*hot_keys.keys).orderBy(*order_by)
    return df.withColumns(
        {name: m.over(F.expr(m.value), window) for name, m in measures.items()}
    )


def _add_sliced_window_measures(
    df: DataFrame,
    hot_keys: HotKeys,
    order_by: Sequence[str],
    measures: dict[str, WindowMeasure],
) -> DataFrame:
    is_hot = hot_keys.slice_count() > 1
    sort_key = F.struct(*order_by)
    slice_keys = [*hot_keys.keys, "_slice"]

    # Range boundaries differ between evaluations, so materialize the slices before two query plans read them.
    partitioned_df = df.repartitionByRange(
        hot_keys.total_slices, *hot_keys.keys, F.when(is_hot, sort_key)
    )
    sliced_df = materialize(partitioned_df.withColumn("_slice", F.spark_partition_id()))
    cross_slice_window = Window.partitionBy(*hot_keys.keys).orderBy("_slice")
    cross_slice_measures = {
        f"_across_{name}": measure for name, measure in measures.items()
    }
    cross_slice_df = (
        sliced_df.filter(is_hot)
        .groupBy(*slice_keys)
        .agg(
            *(
                m.summary(F.expr(m.value), sort_key).alias(name)
                for name, m in cross_slice_measures.items()
            )
        )
        .withColumns(
            {
                name: m.over(F.col(name), cross_slice_window)
                for name, m in cross_slice_measures.items()
            }
        )
    )

    # Safe to broadcast: slices are contiguous ranges, so the row count is below the number of slices plus hot keys.
    joined_df = null_safe_join(
        sliced_df, F.broadcast(cross_slice_df), slice_keys, "left"
    )
    within_slice_window = Window.partitionBy(*slice_keys).orderBy(*order_by)
    measure_cols = {
        name: m.combine(
            m.over(F.expr(m.value), within_slice_window), F.col(f"_across_{name}")
        )
        for name, m in measures.items()
    }
    return joined_df.withColumns(measure_cols).drop("_slice", *cross_slice_measures)


def compute_medians(df: DataFrame, hot_keys: HotKeys, value: str) -> DataFrame:
    """Compute the exact ``median`` and the ``value_count`` of non-null ``value``, grouped by ``hot_keys.keys``.

    For an even count, the median is the mean of the two middle values. Decimals stay exact.
    """
    values_df = repartition_unless_skewed(
        df.select(*hot_keys.keys, value).dropna(subset=[value]), hot_keys
    )
    counts_df = values_df.groupBy(*hot_keys.keys, value).agg(
        F.expr("count(*) AS _copies")
    )
    ranked_df = add_window_measures(
        counts_df,
        hot_keys,
        [value],
        _below=sum_before("_copies"),
        _total=group_aggregate(F.sum, "_copies"),
    )
    return (
        ranked_df.filter("2 * _below <= _total AND _total <= 2 * (_below + _copies)")
        .groupBy(*hot_keys.keys)
        .agg(
            F.expr(f"(min({value}) + max({value})) / 2 AS median"),
            F.expr("max(_total) AS value_count"),
        )
    )
