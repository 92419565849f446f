"""Count and mean aggregations used by the reports.

Rows with a null in any grouping key are excluded, and means ignore missing values. Means are stored as partial
aggregates (an exact sum and a count), so they can be pre-aggregated per customer before a join, merged after it,
and updated when a row is retracted.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

PARTIAL_MEAN_COLUMNS = ("row_count", "value_count", "value_sum")


def group_count(
    df: DataFrame, keys: Sequence[str], output_col: str = "row_count"
) -> DataFrame:
    """Count the rows in each group."""
    return (
        df.dropna(subset=list(keys))
        .groupBy(*keys)
        .agg(F.expr("count(*)").alias(output_col))
    )


def aggregate_partial_means(
    df: DataFrame,
    keys: Sequence[str | Column],
    value: str,
    *extra_aggs: Column,
    sign: str | None = None,
) -> DataFrame:
    """Compute ``row_count``, ``value_count`` and ``value_sum`` per key, plus any ``extra_aggs``.

    Null keys are kept, since they may still match in a null-safe join. NaN is treated as missing. ``sign`` may name
    a column that is 1 for an insertion and -1 for a retraction; the three aggregates are then net changes.
    """
    if dict(df.dtypes)[value] in ("float", "double"):
        value = f"nanvl({value}, NULL)"
    if sign:
        exprs = (
            f"sum({sign})",
            f"sum(IF({value} IS NULL, 0, {sign}))",
            f"sum(IF({sign} < 0, -{value}, {value}))",
        )
    else:
        exprs = ("count(*)", f"count({value})", f"sum({value})")
    partial_aggs = (
        F.expr(f"{expr} AS {name}")
        for expr, name in zip(exprs, PARTIAL_MEAN_COLUMNS, strict=True)
    )
    return df.groupBy(*keys).agg(*partial_aggs, *extra_aggs)


def sum_partial_aggregates(
    df: DataFrame, keys: Sequence[str], measures: Sequence[str] = PARTIAL_MEAN_COLUMNS
) -> DataFrame:
    """Sum ``measures`` to a coarser grain, keeping their column names."""
    sums = (F.expr(f"coalesce(sum({name}), 0) AS {name}") for name in measures)
    return df.dropna(subset=list(keys)).groupBy(*keys).agg(*sums)


def finalize_mean() -> Column:
    """Compute the mean from a row's partial aggregates, or null if there were no values."""
    return F.expr("try_divide(CAST(value_sum AS double), value_count)")


def group_mean(
    df: DataFrame, keys: Sequence[str], value: str, output_col: str = "mean"
) -> DataFrame:
    """Compute the mean of ``value`` for each group."""
    return aggregate_partial_means(df.dropna(subset=list(keys)), keys, value).select(
        *keys, finalize_mean().alias(output_col)
    )
