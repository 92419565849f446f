"""Cataloguing, validation, type inference and schema drift detection for raw backups."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tollkeep.errors import MalformedRecordError
from tollkeep.functions.csv_text import null_if_missing
from tollkeep.functions.times import LOCAL_ZONE, format_timestamp, to_utc
from tollkeep.sources.raw_backups import (
    RejectionReason,
    RawBackups,
    extract_root_dir,
    extract_table_name,
    extract_batch_ts,
)
from tollkeep.sources.stored_table import StoredTable

_INTEGER_PATTERN = r"\A-?\d{1,18}\z"
_NUMBER_PATTERN = r"\A-?\d+(?:\.\d+)?\z"


def build_catalog(backups: RawBackups, time_zone: str = LOCAL_ZONE) -> DataFrame:
    """List every object with its size and ``kind``: ``history``, ``marker`` or ``other``.

    History files also include their table name and batch timestamp, interpreted as local time in ``time_zone``.
    """
    batch_ts = F.col("batch_ts")
    return (
        backups.records.groupBy("object_key")
        .agg(
            F.expr("count_if(record_no > 0) AS record_count"),
            F.expr("sum(octet_length(record_text) + 1L) AS byte_count"),
        )
        .withColumn("batch_ts", extract_batch_ts())
        .select(
            "object_key",
            F.expr("""CASE WHEN batch_ts IS NOT NULL THEN 'history'
                           WHEN endswith(object_key, '/') THEN 'marker'
                           ELSE 'other' END AS kind"""),
            F.when(batch_ts.isNotNull(), extract_table_name()).alias("table_name"),
            batch_ts,
            to_utc(batch_ts, time_zone).alias("batch_ts_utc"),
            format_timestamp(batch_ts).alias("batch_id"),
            "record_count",
            "byte_count",
        )
    )


def validate_history_files(
    backups: RawBackups, quarantine: StoredTable, *, strict: bool = False
) -> DataFrame:
    """Quarantine invalid records, and count each history file's valid records and rejections by reason.

    With ``strict``, a malformed ``updated_at`` raises after the quarantine is written, because the latest
    version of a record cannot be determined without it.
    """
    rejected = quarantine.replace(backups.parse().rejected())
    if strict and (
        bad_record := rejected.filter(
            f"reason = '{RejectionReason.BAD_UPDATED_AT}'"
        ).first()
    ):
        raise MalformedRecordError(
            f"Malformed updated_at in record {bad_record.record_no} of {bad_record.object_key}"
        )

    # Derive the valid count by subtracting rejections, so records are parsed only once.
    rejection_counts = rejected.groupBy("object_key").agg(
        *(
            F.expr(f"count_if(reason = '{reason}') AS {reason}")
            for reason in RejectionReason
        )
    )
    return (
        backups.files()
        .join(rejection_counts, "object_key", "left")
        .fillna(0)
        .selectExpr(
            "object_key",
            "table_name",
            "record_count",
            *map(str, RejectionReason),
            f"record_count - {' - '.join(RejectionReason)} AS valid_count",
        )
    )


def infer_types(backups: RawBackups) -> DataFrame:
    """Infer each history file's column types as a CSV reader without a schema would.

    The type is ``empty``, ``integer``, ``float`` or ``text``. Integer columns with missing values are inferred
    as floats. All records with the expected field count are included, even if otherwise invalid.
    """
    value = F.col("value")
    column_stats = (
        backups.split()
        .selectExpr("object_key", "posexplode(fields) AS (position, value)")
        .withColumn("value", null_if_missing("value"))
        .groupBy("object_key", "position")
        .agg(
            F.expr("count_if(value IS NULL) AS missing_count"),
            F.expr("count(value) AS value_count"),
            F.every(value.rlike(_INTEGER_PATTERN)).alias("all_integers"),
            F.every(value.rlike(_NUMBER_PATTERN)).alias("all_numbers"),
        )
    )
    header_columns = backups.headers().selectExpr(
        "object_key", "posexplode(names) AS (position, column_name)"
    )
    return (
        header_columns.join(column_stats, ["object_key", "position"], "left")
        .fillna(0)
        .selectExpr(
            "object_key",
            "position + 1 AS column_position",
            "column_name",
            "missing_count",
            "value_count",
            """CASE WHEN value_count = 0 THEN 'empty'
                    WHEN all_integers AND missing_count = 0 THEN 'integer'
                    WHEN all_numbers THEN 'float'
                    ELSE 'text' END AS inferred_type""",
        )
    )


def detect_schema_drift(backups: RawBackups) -> DataFrame:
    """List history files whose header differs from the previous file for the same site and table.

    Window partitions stay small because they hold one header per backup run, not the data records.
    """
    batch_window = Window.partitionBy(extract_root_dir(), "table_name").orderBy(
        "batch_ts", "object_key"
    )
    return (
        backups.headers()
        .withColumns(
            {
                "previous_key": F.lag("object_key").over(batch_window),
                "before": F.lag("names").over(batch_window),
            }
        )
        .filter("names <> before")
        .selectExpr(
            "object_key",
            "table_name",
            "previous_key",
            "array_join(sort_array(array_except(names, before)), ',') AS added_columns",
            "array_join(sort_array(array_except(before, names)), ',') AS removed_columns",
            "array_intersect(names, before) <> array_intersect(before, names) AS reordered",
        )
    )
