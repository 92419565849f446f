"""Raw CSV backups from other sites, which may have schema drift and malformed records.

A history file of table ``T`` has the key ``<root>/T/T_<stamp>.csv``. All other objects are ignored. Fields are
mapped to columns by name using each file's own header. Headers are parsed once per file and joined to the
records, so a large file is parsed in parallel across all partitions that contain its records.
"""

import re
from collections.abc import Mapping, Sequence
from enum import StrEnum

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tollkeep.errors import MissingHistoryError
from tollkeep.functions.csv_text import (
    MISSING_TOKEN_LIST,
    MISSING_TOKENS,
    null_if_missing,
    parse_field,
    split_record,
    unescape,
)
from tollkeep.functions.sql_text import quote_identifier, string_literal
from tollkeep.functions.times import TIMESTAMP_PATTERN, parse_timestamp
from tollkeep.operators.joins import broadcast_or_salted_join
from tollkeep.runtime import materialize
from tollkeep.sources.raw_records import read_records
from tollkeep.tables import BUSINESS_TABLES, DEFAULT_ID_TYPE, RECORD_SCHEMA, Table

_RECORD_ID_COLUMNS = (
    "object_key",
    "record_no",
    "record_text",
    "table_name",
    "batch_ts",
)
PARSED_COLUMNS = (*_RECORD_ID_COLUMNS, "fault")
QUARANTINE_SCHEMA = (
    f"{RECORD_SCHEMA}, table_name string, batch_ts timestamp_ntz, reason string"
)


class RejectionReason(StrEnum):
    """Why a record failed validation. The first matching reason is reported."""

    BAD_SHAPE = "bad_shape"
    BAD_UPDATED_AT = "bad_updated_at"
    BAD_VALUE = "bad_value"


def _build_object_key_pattern(tables: Sequence[Table]) -> str:
    table_pattern = "|".join(re.escape(table.name) for table in tables)
    return rf"\A[^/]+/({table_pattern})/\1_({TIMESTAMP_PATTERN})\.csv\z"


def extract_batch_ts(tables: Sequence[Table] = BUSINESS_TABLES) -> Column:
    """Extract the batch timestamp from ``object_key``, or null if it is not a history file of ``tables``."""
    return parse_timestamp(
        F.regexp_extract("object_key", _build_object_key_pattern(tables), 2)
    )


def extract_table_name() -> Column:
    """Extract the table name from the ``object_key`` of a history file."""
    return F.expr("substring_index(substring_index(object_key, '/', 2), '/', -1)")


def extract_root_dir() -> Column:
    """Extract the site's root directory from ``object_key``."""
    return F.expr("substring_index(object_key, '/', 1)")


def _prevent_inlining(expr: Column) -> Column:
    """Prevent Catalyst from inlining an expensive expression into every filter that uses its result."""
    return F.explode(F.array(expr))


class RawBackups:
    """Backup files represented as ``object_key``, ``record_no`` (0 is the header) and ``record_text``.

    ID columns are parsed as ``id_type``.
    """

    def __init__(self, records: DataFrame, id_type: str = DEFAULT_ID_TYPE):
        self.records = records
        self.id_type = id_type

    @classmethod
    def from_folder(
        cls,
        spark: SparkSession,
        base_dir: str,
        files: Sequence[str] | None = None,
        tables: Sequence[Table] = BUSINESS_TABLES,
        id_type: str = DEFAULT_ID_TYPE,
    ) -> "RawBackups":
        """Read the files under ``base_dir`` (one root directory per site), or only ``files`` if given.

        Files that do not match the batch filename pattern for ``tables`` are not opened.
        """
        file_glob = "{" + ",".join(table.name for table in tables) + "}_[0-9]*.csv"
        return cls(
            materialize(
                read_records(spark, base_dir, files, file_glob).drop("well_formed")
            ),
            id_type,
        )

    def files(self, tables: Sequence[Table] = BUSINESS_TABLES) -> DataFrame:
        """List the history files of ``tables`` with ``table_name``, ``batch_ts`` and ``record_count``."""
        counts_df = (
            self._near(tables)
            .groupBy("object_key")
            .agg(F.expr("count_if(record_no > 0) AS record_count"))
        )
        return self._identified(counts_df, tables)

    def headers(self, tables: Sequence[Table] = BUSINESS_TABLES) -> DataFrame:
        """List the history files that have a well-formed header, with the header fields in ``names``."""
        header_names = F.transform(split_record("record_text"), unescape)
        headers_df = self._identified(
            self._near(tables).filter("record_no = 0"), tables
        )
        return headers_df.select(
            "object_key", "table_name", "batch_ts", header_names.alias("names")
        ).dropna()

    def has_history(self, table: Table) -> bool:
        """Return whether a table has a history file. The scan stops at the first match."""
        return (
            not self._near([table])
            .filter(extract_batch_ts([table]).isNotNull())
            .isEmpty()
        )

    def require(self, tables: Sequence[Table]) -> None:
        """Raise :class:`MissingHistoryError` unless each table has at least one history file."""
        if missing := [table.name for table in tables if not self.has_history(table)]:
            raise MissingHistoryError(f"No history file of {', '.join(missing)}")

    def split(
        self, tables: Sequence[Table] = BUSINESS_TABLES, *header_exprs: str
    ) -> DataFrame:
        """Split history file data records into ``fields``, which is null if the field count differs from the header.

        ``header_exprs`` are SQL expressions over :meth:`headers` whose results are joined to each file's records.
        """
        headers_df = self.headers(tables).selectExpr(
            "object_key", "batch_ts", "size(names) AS width", *header_exprs
        )
        records_df = self._near(tables).filter("record_no > 0")
        return (
            broadcast_or_salted_join(
                records_df, headers_df, ["object_key"], ["record_no"], "left"
            )
            .withColumn("batch_ts", F.coalesce("batch_ts", extract_batch_ts(tables)))
            .filter("batch_ts IS NOT NULL")
            .select(
                "*",
                extract_table_name().alias("table_name"),
                _prevent_inlining(split_record("record_text")).alias("fields"),
            )
            .withColumn("fields", F.expr("IF(size(fields) = width, fields, NULL)"))
        )

    def column_text(
        self, column_name: str, tables: Sequence[Table] = BUSINESS_TABLES
    ) -> DataFrame:
        """Extract one column from each data record as untyped ``text``, which is null if absent or ``bad_shape``."""
        records_df = self.split(
            tables, f"{_header_index_sql(column_name, tables)} AS position"
        )
        text = unescape(F.get("fields", "position")).alias("text")
        return records_df.select(
            "object_key", "record_no", text, F.isnull("fields").alias("bad_shape")
        )

    def parse(
        self,
        tables: Sequence[Table] = BUSINESS_TABLES,
        text_columns: Mapping[str, str] | None = None,
    ) -> "ParsedBackups":
        """Cast and validate every data record of ``tables`` in a single pass.

        ``text_columns`` maps additional string columns to their source header names.
        """
        types = {
            name: sql_type
            for table in tables
            for name, sql_type in table.with_ids(self.id_type).columns.items()
        }
        position_exprs = {
            name: _header_index_sql(name, [t for t in tables if name in t.columns])
            for name in types
        }
        header_exprs = [f"array({', '.join(position_exprs.values())}) AS positions"]
        raw_cols = {name: f"_raw_{index}" for index, name in enumerate(types)}
        field_exprs = [
            f"get(fields, positions[{index}]) AS {raw_cols[name]}"
            for index, name in enumerate(types)
        ]
        if text_columns:
            # There may be thousands of text columns, so carry them as one array until the end to keep the plan small.
            names_sql = (
                f"array({', '.join(map(string_literal, text_columns.values()))})"
            )
            header_exprs.append(
                f"transform({names_sql}, name -> int(array_position(names, name)) - 1) AS text_positions"
            )
            field_exprs.append(
                "transform(text_positions, position -> get(fields, position)) AS _texts"
            )

        raw_df = self.split(tables, *header_exprs).selectExpr(
            *_RECORD_ID_COLUMNS, "fields IS NULL AS _misshapen", *field_exprs
        )
        typed_df = raw_df.withColumns(
            {
                name: (
                    unescape(null_if_missing(raw_cols[name]))
                    if sql_type == "string"
                    else parse_field(raw_cols[name], sql_type)
                )
                for name, sql_type in types.items()
            }
        )
        is_malformed = {
            name: f"({name} IS NULL AND {raw_cols[name]} NOT IN {MISSING_TOKEN_LIST})"
            for name, sql_type in types.items()
            if sql_type != "string"
        }
        reason = F.expr(f"""
            CASE WHEN _misshapen THEN '{RejectionReason.BAD_SHAPE}'
                 WHEN {is_malformed["updated_at"]} THEN '{RejectionReason.BAD_UPDATED_AT}'
                 WHEN {" OR ".join(is_malformed.values())} THEN '{RejectionReason.BAD_VALUE}'
            END""")
        parsed_df = typed_df.withColumn("fault", _prevent_inlining(reason)).drop(
            "_misshapen", *raw_cols.values()
        )
        if text_columns:
            cleaned = F.transform(
                "_texts",
                lambda text: F.when(~text.isin(*MISSING_TOKENS), unescape(text)),
            )
            text_exprs = (f"_texts[{index}]" for index in range(len(text_columns)))
            parsed_df = parsed_df.withColumn(
                "_texts", _prevent_inlining(cleaned)
            ).selectExpr("* EXCEPT (_texts)", *text_exprs)
            parsed_df = parsed_df.toDF(
                *parsed_df.columns[: -len(text_columns)], *text_columns
            )
        return ParsedBackups(
            parsed_df.withColumn(
                "record_text", F.expr("IF(fault IS NULL, NULL, record_text)")
            )
        )

    def _near(self, tables: Sequence[Table]) -> DataFrame:
        """Prefilter records to the tables' directories, using a predicate that can be pushed down to the scan."""
        predicates = (
            f"contains(object_key, {string_literal(f'/{table.name}/')})"
            for table in tables
        )
        return self.records.filter(" OR ".join(predicates))

    @staticmethod
    def _identified(df: DataFrame, tables: Sequence[Table]) -> DataFrame:
        enriched_df = df.withColumns(
            {
                "table_name": extract_table_name(),
                "batch_ts": _prevent_inlining(extract_batch_ts(tables)),
            }
        )
        return enriched_df.filter("batch_ts IS NOT NULL")


def _header_index_sql(header_name: str, tables: Sequence[Table]) -> str:
    """Build SQL for a name's first zero-based index in the header, or -1 if absent or in another table's file."""
    table_names = ", ".join(string_literal(table.name) for table in tables)
    return f"IF(table_name IN ({table_names}), int(array_position(names, {string_literal(header_name)})) - 1, -1)"


class ParsedBackups:
    """Typed data records with any rejection reason in ``fault``. Only invalid records retain their raw text."""

    def __init__(self, df: DataFrame):
        self.rows = df

    def materialized(self) -> "ParsedBackups":
        """Materialize the records so that jobs that read them repeatedly parse them only once."""
        return ParsedBackups(materialize(self.rows))

    def valid(self, table: Table, *extra_columns: str) -> DataFrame:
        """Return a table's valid records with its own columns, followed by ``extra_columns``."""
        valid_df = self.rows.filter(
            f"fault IS NULL AND table_name = {string_literal(table.name)}"
        )
        return valid_df.select(*table.columns, *map(quote_identifier, extra_columns))

    def history(self, table: Table) -> DataFrame:
        """Return a table's history: its valid records from all root directories, with ``batch_ts``."""
        return self.valid(table, "batch_ts")

    def rejected(self) -> DataFrame:
        """Return the invalid records with their file, position, raw text and ``reason``."""
        return self.rows.filter("fault IS NOT NULL").selectExpr(
            *_RECORD_ID_COLUMNS, "fault AS reason"
        )
