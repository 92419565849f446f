"""Deduplicate backed-up row versions to the latest version of each record.

Versions are ranked by ``updated_at``, with null ranking highest. Ties are broken by the later batch and
then by the greatest remaining columns in table order, so the result never depends on row order.

The ranking is expressed as the maximum of a struct. That makes it an ordinary aggregate: every task reduces
its rows to one per key before the shuffle, and the same expression works on streams and stored state.
"""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tollkeep.functions.sql_text import quote_identifier
from tollkeep.operators.skew import repartition_unless_skewed, find_hot_keys

CHANGE_TIME = "coalesce(updated_at, created_at)"


def build_ranking_struct(
    df: DataFrame,
    keys: Sequence[str],
    columns: Sequence[str] | None = None,
    *,
    nulls_win: bool = True,
) -> Column:
    """Build a struct whose maximum per key is the latest row version.

    Args:
        df: The row versions. Their column order is the tie-break order.
        keys: The columns that identify a record.
        columns: The fields that the caller needs; all by default. Tie-breakers after the last of them
            cannot change their values, so those columns are neither read nor shuffled.
        nulls_win: Pass ``False`` for a source that leaves ``updated_at`` null on insert. Rows then rank by
            ``updated_at``, falling back to ``created_at``, and a row with neither is the oldest.
    """
    leading_columns = ["updated_at", "batch_ts"] if nulls_win else ["batch_ts"]
    fields = [
        name
        for name in dict.fromkeys(leading_columns + df.columns)
        if name in df.columns and name not in keys
    ]
    if columns is not None:
        fields = fields[: max(map(fields.index, columns), default=-1) + 1]
    recency = "updated_at IS NULL" if nulls_win else CHANGE_TIME
    return F.expr(
        f"struct({', '.join([f'{recency} AS _recency', *map(quote_identifier, fields)])})"
    )


def get_struct_field_paths(struct_column: str, columns: Sequence[str]) -> list[str]:
    """Return the paths of ``columns`` inside ``struct_column``, for use in a ``select``."""
    return [f"{struct_column}.{quote_identifier(name)}" for name in columns]


def get_latest_per_key(
    df: DataFrame,
    keys: Sequence[str],
    columns: Sequence[str] | None = None,
    *,
    nulls_win: bool = True,
    **aggregates: Column,
) -> DataFrame:
    """Return the latest row for each key, treating null keys as equal.

    The output has the keys, then ``columns`` (all non-key columns by default), then any named ``aggregates``
    over all of the key's rows. See :func:`build_ranking_struct` for the other arguments.
    """
    if columns is None:
        columns = [name for name in df.columns if name not in keys]
    latest = F.max(build_ranking_struct(df, keys, columns, nulls_win=nulls_win)).alias(
        "_current"
    )
    return (
        df.groupBy(*keys)
        .agg(latest, *(aggregate.alias(name) for name, aggregate in aggregates.items()))
        .selectExpr(*keys, *get_struct_field_paths("_current", columns), *aggregates)
    )


def get_latest_per_step(
    history: DataFrame, key: str, step: Column, columns: Sequence[str]
) -> DataFrame:
    """Return each key's latest row as of every ``step`` in which the key has row versions.

    The struct column ``current`` holds the latest version across that step and all earlier ones. Versions are
    pre-aggregated to one per key and step, so no window partition holds more rows than there are steps.
    """
    cumulative_window = (
        Window.partitionBy(key)
        .orderBy("step")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return (
        repartition_unless_skewed(history, find_hot_keys(history, [key]))
        .groupBy(key, step.alias("step"))
        .agg(F.max(build_ranking_struct(history, [key], columns)).alias("best"))
        .select(key, "step", F.max("best").over(cumulative_window).alias("current"))
    )


def build_snapshot_intervals(
    history: DataFrame, key: str, cutoffs: Sequence[datetime], columns: Sequence[str]
) -> DataFrame:
    """Compute each key's point-in-time snapshots in a single pass over the history.

    Snapshot ``i`` includes the batches before ``cutoffs[i]``; cutoffs must be ascending. Each returned row holds
    the values of ``columns`` that are valid from ``first_snapshot`` to ``last_snapshot`` inclusive.
    """
    cutoff_conditions = [f"batch_ts < TIMESTAMP_NTZ '{cutoff}'" for cutoff in cutoffs]
    when_clauses = " ".join(
        f"WHEN {condition} THEN {index}"
        for index, condition in enumerate(cutoff_conditions)
    )
    steps = get_latest_per_step(
        history.filter(cutoff_conditions[-1]),
        key,
        F.expr(f"CASE {when_clauses} END"),
        columns,
    )
    next_step = F.lead("step", default=len(cutoffs)).over(
        Window.partitionBy(key).orderBy("step")
    )
    return steps.select(
        key,
        *get_struct_field_paths("current", columns),
        F.col("step").alias("first_snapshot"),
        (next_step - 1).alias("last_snapshot"),
    )
