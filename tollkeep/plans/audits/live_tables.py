"""Data quality checks for the live tables."""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tollkeep.functions.csv_text import is_missing_token
from tollkeep.functions.sql_text import quote_identifier
from tollkeep.operators.deltas import union_by_name
from tollkeep.operators.joins import null_safe_join
from tollkeep.operators.skew import count_row_occurrences
from tollkeep.runtime import run_in_parallel, create_small_dataframe, materialize
from tollkeep.sources.interfaces import HistorySource, LiveTableSource
from tollkeep.tables import BILLING, BUSINESS_TABLES, CUSTOMERS, DEVICES, RATINGS, Table

_BYTES_PER_TASK = 96 << 20
# Approximate aggregation memory per value, excluding string or binary content.
_BYTES_PER_VALUE = 96


def find_orphan_customer_ids(
    source: LiveTableSource, histories: HistorySource
) -> DataFrame:
    """Return customer ids referenced by live bills, ratings or devices but missing from the live customer table.

    ``in_backup`` indicates whether the customer can be restored from the history.
    """
    references = union_by_name(
        source.source(table.name).select(
            F.lit(table.name).alias("table_name"), "customer_id", "created_at"
        )
        for table in (BILLING, RATINGS, DEVICES)
    )
    reference_counts = references.groupBy("table_name", "customer_id").agg(
        F.expr("count(*) AS row_count"), F.expr("min(created_at) AS first_created_at")
    )
    live_ids = source.source(CUSTOMERS.name).select("customer_id").distinct()
    backup_ids = (
        histories.history(CUSTOMERS)
        .selectExpr("customer_id", "true AS in_backup")
        .distinct()
    )
    orphans = null_safe_join(reference_counts, live_ids, ["customer_id"], "anti")
    return null_safe_join(orphans, backup_ids, ["customer_id"], "left").fillna(
        {"in_backup": False}
    )


def profile_columns(
    spark: SparkSession,
    source: LiveTableSource,
    tables: Sequence[Table] = BUSINESS_TABLES,
) -> DataFrame:
    """Compute exact row, null and distinct counts for every column of the live tables.

    String columns also report ``max_length`` and ``token_count``, the number of values that a CSV backup would
    convert to null. The task count scales with table size to keep tasks small. File-based sources are scanned up
    to four times per column; other sources are read once and materialized in the shared directory.
    """
    table_names = [table.name for table in tables]
    dfs_by_table = dict(
        zip(
            table_names, run_in_parallel(spark, source.source, table_names), strict=True
        )
    )
    column_metadata = create_small_dataframe(
        spark,
        [
            (table, name, dtype == "string")
            for table, df in dfs_by_table.items()
            for name, dtype in df.dtypes
        ],
        "table_name string, column_name string, is_text boolean",
    )
    column_stats = (
        union_by_name(
            run_in_parallel(
                spark,
                lambda name: _value_counts(name, dfs_by_table[name]),
                dfs_by_table,
            )
        )
        .groupBy("table_name", "column_name")
        .agg(
            F.expr("sum(copies) AS row_count"),
            F.expr("sum(IF(is_null, copies, 0)) AS null_count"),
            F.expr("count_if(NOT is_null) AS distinct_count"),
            F.sum(F.when(is_missing_token("text"), F.col("copies"))).alias("tokens"),
            F.expr("max(length(text)) AS max_length"),
        )
    )
    return column_metadata.join(
        column_stats, ["table_name", "column_name"], "left"
    ).selectExpr(
        "table_name",
        "column_name",
        *(
            f"coalesce({name}, 0) AS {name}"
            for name in ("row_count", "null_count", "distinct_count")
        ),
        "IF(is_text, coalesce(tokens, 0), NULL) AS token_count",
        "max_length",
    )


def _value_counts(table_name: str, df: DataFrame) -> DataFrame:
    """Count occurrences of each value per column as ``copies``. Columns are unpivoted by type to avoid casts."""
    if not df.inputFiles():
        df = materialize(df)
    dtypes = dict(df.dtypes)
    column_bytes = _estimate_bytes_per_column(df)

    def count_values_for_type(dtype: str) -> DataFrame:
        column_names = [name for name in dtypes if dtypes[name] == dtype]
        unpivoted = df.select(
            F.posexplode(F.array(*map(quote_identifier, column_names))).alias(
                "place", "value"
            )
        )
        num_partitions = math.ceil(
            sum(column_bytes[name] for name in column_names) / _BYTES_PER_TASK
        )
        return count_row_occurrences(unpivoted, num_partitions).select(
            F.lit(table_name).alias("table_name"),
            F.get(F.lit(column_names), "place").alias("column_name"),
            "copies",
            F.isnull("value").alias("is_null"),
            F.expr("value" if dtype == "string" else "string(NULL)").alias("text"),
        )

    return union_by_name(
        run_in_parallel(
            df.sparkSession, count_values_for_type, dict.fromkeys(dtypes.values())
        )
    )


def _estimate_bytes_per_column(df: DataFrame) -> dict[str, int]:
    """Estimate the memory needed to group by each column, assuming all of its values are distinct."""

    def build_size_sql(name: str, dtype: str) -> str:
        content_bytes = (
            f"coalesce(sum(octet_length({quote_identifier(name)})), 0)"
            if dtype in ("string", "binary")
            else 0
        )
        return f"count(*) * {_BYTES_PER_VALUE} + {content_bytes}"

    return dict(
        zip(
            df.columns,
            df.selectExpr(*(build_size_sql(*column) for column in df.dtypes)).first(),
            strict=True,
        )
    )
