"""Audits of backup completeness and batch contents."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tollkeep.operators.deltas import deduplicate_row_images, is_changed_since
from tollkeep.operators.ordered import max_before, group_aggregate, add_window_measures
from tollkeep.operators.skew import repartition_unless_skewed, find_hot_keys
from tollkeep.plans.current import get_batch_rows
from tollkeep.sources.interfaces import HistorySource
from tollkeep.tables import NO_NEW_DATA, Table


def reconcile(
    source: DataFrame, history: DataFrame, table: Table, watermark: datetime
) -> DataFrame:
    """Return the keys that differ between a live table and its backup.

    ``status`` is ``deleted`` if the key exists only in the backup, ``missed`` if the backup lacks a row that no
    future run will extract, and ``pending`` if the next run will extract the missing rows.
    """
    combined = source.selectExpr(*table.columns, "true AS live").union(
        history.selectExpr(*table.columns, "false")
    )
    image_counts = (
        repartition_unless_skewed(combined, find_hot_keys(combined, [table.key]))
        .groupBy(*table.columns)
        .agg(
            F.expr("count_if(live) AS in_source"),
            F.expr("count_if(NOT live) AS in_history"),
        )
        .withColumn("will_be_extracted", is_changed_since(watermark).eqNullSafe(True))
    )
    return (
        image_counts.groupBy(table.key)
        .agg(
            F.expr("sum(in_source) AS source_rows"),
            F.expr("sum(in_history) AS history_rows"),
            F.expr("sum(IF(in_history = 0, in_source, 0)) AS uncovered_rows"),
            F.expr("any(in_history = 0 AND NOT will_be_extracted) AS missed"),
        )
        .filter("source_rows = 0 OR uncovered_rows > 0")
        .selectExpr(
            table.key,
            "CASE WHEN source_rows = 0 THEN 'deleted' WHEN missed THEN 'missed' ELSE 'pending' END AS status",
            "source_rows",
            "history_rows",
            "uncovered_rows",
        )
    )


def audit_notices(
    notices: DataFrame, histories: HistorySource, tables: Sequence[Table]
) -> DataFrame:
    """Reconcile the delta notices for each table and run against the rows in the table's history."""
    table_notices = notices.filter(
        F.col("table_name").isin([table.name for table in tables])
    )
    return (
        get_batch_rows(notices.sparkSession, histories, tables)
        .unionByName(table_notices, allowMissingColumns=True)
        .groupBy("table_name", "batch_ts")
        .agg(
            F.expr("count(data_path) AS notice_count"),
            F.expr("count_if(data_path IS NULL) AS row_count"),
            F.expr(f"count_if(data_path <> '{NO_NEW_DATA}') > 0 AS announced"),
        )
        .selectExpr(
            "* EXCEPT (announced)",
            f"""CASE WHEN announced AND row_count > 0 THEN 'ok'
                     WHEN announced THEN 'missing file'
                     WHEN row_count > 0 THEN 'unannounced'
                     ELSE '{NO_NEW_DATA}' END AS status""",
        )
    )


def profile_batches(history: DataFrame, table: Table) -> DataFrame:
    """Count each batch's rows by change type, relative to earlier batches.

    A row is ``repeated`` if it is a duplicate within its batch, ``new`` if no earlier batch has its key,
    ``resent`` if an earlier batch has the same row image, ``stale`` if an earlier batch has a newer version,
    and ``changed`` otherwise.
    """
    hot_keys = find_hot_keys(history, [table.key])
    image_counts = (
        repartition_unless_skewed(history, hot_keys)
        .groupBy(*table.history_columns)
        .agg(F.expr("count(*) AS copies"))
    )
    first_occurrences = (
        image_counts.groupBy(*table.columns)
        .agg(F.expr("min(batch_ts) AS batch_ts"))
        .groupBy(table.key, "batch_ts", "updated_at")
        .agg(F.expr("count(*) AS images"))
    )
    # With this sort order, a preceding row with a greater updated_at must belong to an earlier batch.
    windowed = add_window_measures(
        first_occurrences,
        hot_keys,
        ["batch_ts", "updated_at"],
        first_batch=group_aggregate(F.min, "batch_ts"),
        newest_before=max_before("updated_at"),
    )
    change_type_sql = "CASE WHEN batch_ts = first_batch THEN 'new' WHEN newest_before > updated_at THEN 'stale' ELSE 'changed' END"
    return (
        image_counts.select("batch_ts", "copies")
        .unionByName(
            windowed.selectExpr("batch_ts", "images", f"{change_type_sql} AS kind"),
            allowMissingColumns=True,
        )
        .groupBy("batch_ts")
        .agg(
            F.expr("sum(copies) AS row_count"),
            F.expr("sum(copies - 1) AS repeated_rows"),
            F.expr("sum(IF(kind = 'new', images, 0)) AS new_rows"),
            F.expr("count(copies) - sum(coalesce(images, 0)) AS resent_rows"),
            F.expr("sum(IF(kind = 'stale', images, 0)) AS stale_rows"),
            F.expr("sum(IF(kind = 'changed', images, 0)) AS changed_rows"),
        )
    )


def find_version_conflicts(history: DataFrame, table: Table) -> DataFrame:
    """Return the keys where row images tie for latest, or a null ``updated_at`` outranks timestamped images."""
    distinct_images = deduplicate_row_images(
        repartition_unless_skewed(history, find_hot_keys(history, [table.key]))
    )
    return (
        distinct_images.groupBy(table.key, "updated_at")
        .agg(F.expr("count(*) AS images"))
        .groupBy(table.key)
        .agg(
            F.expr("sum(images) AS image_count"),
            F.expr("sum(IF(updated_at IS NULL, images, NULL)) AS undated"),
            F.expr("max_by(images, updated_at) AS newest"),
            F.expr("max(updated_at) AS newest_updated_at"),
        )
        .selectExpr(
            table.key,
            "image_count",
            "coalesce(undated, newest) AS top_images",
            "coalesce(image_count - undated, 0) AS hidden_images",
            "newest_updated_at",
        )
        .filter("top_images > 1 OR hidden_images > 0")
    )
