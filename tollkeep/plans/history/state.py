"""Current-state tables: full rebuilds, delta merges and point-in-time restores."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tollkeep.functions.times import timestamp_literal
from tollkeep.operators.joins import null_safe_join, salted_join
from tollkeep.operators.skew import find_hot_keys
from tollkeep.operators.versions import (
    get_struct_field_paths,
    get_latest_per_key,
    build_ranking_struct,
)
from tollkeep.plans.current import CUSTOMER_GROUP_COLUMNS
from tollkeep.runtime import run_in_parallel
from tollkeep.sources.interfaces import HistorySource
from tollkeep.sources.locations import prune_batches
from tollkeep.sources.stored_table import StoredTable
from tollkeep.tables import BILLING, CUSTOMERS, Table


def open_current_state_table(
    spark: SparkSession, path: str, table: Table
) -> StoredTable:
    """Open the stored table at ``path`` that holds one current row per key of ``table``."""
    return StoredTable(spark, path, table.history_schema, [table.key])


def rebuild_state(
    history: DataFrame, table: Table, destination: StoredTable
) -> DataFrame:
    """Write and return the latest row per key, with the key's history row count in ``history_rows``."""
    return destination.replace(
        get_latest_per_key(history, [table.key], history_rows=F.expr("count(*)"))
    )


def compare_version_rules(history: DataFrame, table: Table) -> DataFrame:
    """Return the latest row per key by change time, flagging differences from the default version rule.

    The default rule ranks a null ``updated_at`` highest.
    """
    latest_by_rule = history.groupBy(table.key).agg(
        F.max(build_ranking_struct(history, [table.key], nulls_win=False)).alias(
            "by_change_time"
        ),
        F.max(build_ranking_struct(history, [table.key])).alias("by_default"),
    )
    value_columns = [name for name in history.columns if name != table.key]
    change_time_fields = get_struct_field_paths("by_change_time", value_columns)
    default_fields = get_struct_field_paths("by_default", value_columns)
    match_condition = " AND ".join(
        f"{left} <=> {right}"
        for left, right in zip(change_time_fields, default_fields, strict=True)
    )
    return latest_by_rule.selectExpr(
        table.key,
        *change_time_fields,
        f"NOT ({match_condition}) AS differs_from_default",
    )


def merge_delta(state: StoredTable, delta: DataFrame) -> None:
    """Upsert the rows of ``delta`` that are new or supersede the stored version. The merge is idempotent.

    Only the delta and the part of the state containing its keys are read, and only changed keys are written. Each
    row in ``state.changes`` carries its previous version in ``replaced``, so downstream aggregates can be corrected.
    ``delta`` is read more than once, so it must come from files rather than directly from a live database.
    """
    existing = state.rows_for(delta, exact=False)
    value_columns = [name for name in existing.columns if name not in state.keys]
    ranking_struct = build_ranking_struct(existing, state.keys)
    candidates = existing.selectExpr("*", "true AS _stored").union(
        delta.selectExpr(*existing.columns, "false")
    )
    state.upsert(
        candidates.groupBy(*state.keys)
        .agg(
            F.max(ranking_struct).alias("current"),
            F.max(F.when(F.col("_stored"), ranking_struct)).alias("replaced"),
        )
        .filter("NOT current <=> replaced")
        .selectExpr(
            *state.keys, *get_struct_field_paths("current", value_columns), "replaced"
        )
    )


def merge_delta_with_actions(state: StoredTable, delta: DataFrame) -> DataFrame:
    """Merge ``delta`` and return the full state, with ``action`` set to ``inserted``, ``updated`` or ``kept``."""
    previous_state = state.read()
    version = state.version_count
    merge_delta(state, delta)
    changed = state.changes(version)
    unchanged = null_safe_join(previous_state, changed, state.keys, "anti").withColumn(
        "action", F.lit("kept")
    )
    return unchanged.union(
        changed.selectExpr(
            *previous_state.columns, "IF(replaced IS NULL, 'inserted', 'updated')"
        )
    )


def restore_tables(
    spark: SparkSession,
    histories: HistorySource,
    restore_point: datetime,
    destination: str,
    tables: Sequence[Table] = (BILLING, CUSTOMERS),
) -> list[DataFrame]:
    """Restore each table under ``destination`` from the batches up to and including ``restore_point``.

    The restored tables have the same columns as the live tables and are returned in the order of ``tables``.
    """

    def restore_table(table: Table) -> DataFrame:
        history = prune_batches(
            histories, lambda batch_ts: batch_ts <= restore_point
        ).history(table)
        history_as_of = history.filter(
            F.col("batch_ts") <= timestamp_literal(restore_point)
        )
        snapshot = get_latest_per_key(history_as_of, [table.key]).drop("batch_ts")
        return StoredTable(spark, f"{destination}/{table.name}").replace(snapshot)

    return run_in_parallel(spark, restore_table, tables)


def enrich_restored_bills(bills: DataFrame, customers: DataFrame) -> DataFrame:
    """Left join bills to customers, adding a ``has_customer`` flag, the segment and the connection type."""
    customer_attributes = customers.selectExpr(
        "customer_id", "true AS has_customer", *CUSTOMER_GROUP_COLUMNS
    )
    joined = salted_join(
        bills,
        customer_attributes,
        find_hot_keys(bills, ["customer_id"]),
        ["billing_id"],
        "left",
    )
    return joined.fillna({"has_customer": False})
