"""Expected results of the raw-file queries, expressed in DuckDB SQL."""

from tollkeep.plans.sql import MISSING_TOKENS_SQL
from tollkeep.tables import (
    BILLING,
    BUSINESS_TABLES,
    CUSTOMERS,
    RATINGS,
    TABLES_BY_NAME,
    Table,
)

_TYPE_PATTERNS = {
    "int": r"-?[0-9]+(\.0)?",
    "bigint": r"-?[0-9]+(\.0)?",
    "decimal(18,2)": r"-?[0-9]+(\.[0-9]{1,2})?",
    "date": r"[0-9]{4}-[0-9]{2}-[0-9]{2}",
    "timestamp_ntz": r"[0-9]{4}-[0-9]{2}-[0-9]{2}( ([01][0-9]|2[0-3])(:[0-5][0-9]){2}(\.[0-9]{1,6})?)?",
}
_CSV_FIELD_PATTERN = r'("([^"]|"")*"|[^",\r\n]*)'

HISTORY_FILES = rf"""(
    SELECT * FROM (
        SELECT object_key, split_part(object_key, '/', 1) AS root, split_part(object_key, '/', 2) AS table_name,
               try_strptime(regexp_replace(split_part(object_key, '/', 3), '[^0-9]', '', 'g'), '%Y%m%d%H%M%S')
                 AS batch_ts
        FROM (SELECT DISTINCT object_key FROM backup_files))
    WHERE year(batch_ts) > 0 AND regexp_full_match(object_key,
        '[^/]+/({"|".join(f"{name}/{name}" for name in TABLES_BY_NAME)})_'
        || '([0-9]{{8}}_[0-9]{{6}}|[0-9]{{4}}(-[0-9][0-9]){{2}}_[0-9][0-9](-[0-9][0-9]){{2}})\.csv'))"""

_SPLIT_RECORDS = rf"""(
    SELECT *, CASE WHEN regexp_full_match(record_text, '{_CSV_FIELD_PATTERN}(,{_CSV_FIELD_PATTERN})*') THEN
        [if(f[1] = '"', replace(f[2:-2], '""', '"'), f)
         FOR f IN regexp_extract_all(record_text || ',', '{_CSV_FIELD_PATTERN},', 1)] END AS fields
    FROM backup_files JOIN {HISTORY_FILES} USING (object_key))"""

_HEADERS = f"""(
    SELECT object_key, root, table_name, batch_ts, fields AS names
    FROM {_SPLIT_RECORDS} WHERE record_no = 0 AND fields IS NOT NULL)"""

DATA_RECORDS = f"""(
    SELECT r.*, names, coalesce(len(fields) = len(names), false) AS right_shape
    FROM {_SPLIT_RECORDS} r LEFT JOIN {_HEADERS} h USING (object_key) WHERE record_no > 0)"""


def field(name: str) -> str:
    """Return SQL that looks up a data record's field by its header ``name``."""
    return f"fields[list_position(names, '{name}')]"


def cast_field_sql(name: str, sql_type: str) -> str:
    """Return SQL that casts a field to ``sql_type``, yielding null if it is missing or malformed."""
    if sql_type == "string":
        return f"CASE WHEN {field(name)} NOT IN {MISSING_TOKENS_SQL} THEN {field(name)} END"
    nonzero_year_check = f"AND {field(name)} NOT LIKE '0000-%'"
    cast = f"try_cast({field(name)} AS {sql_type.removesuffix('_ntz')})"
    return f"CASE WHEN regexp_full_match({field(name)}, '{_TYPE_PATTERNS[sql_type]}') {nonzero_year_check} THEN {cast} END"


def malformed(name: str, sql_type: str) -> str:
    """Return a SQL predicate that is true if a field is present but cannot be parsed as ``sql_type``."""
    return f"coalesce({field(name)} NOT IN {MISSING_TOKENS_SQL} AND ({cast_field_sql(name, sql_type)}) IS NULL, false)"


def validation_outcomes_sql(table: Table) -> str:
    """Return a subquery for a table's data records with their typed values and validation ``outcome``."""
    return f"""(
        SELECT *, {", ".join(f"{cast_field_sql(*column)} AS {column[0]}" for column in table.columns.items())},
               CASE WHEN NOT right_shape THEN 'bad_shape'
                    WHEN {malformed("updated_at", "timestamp_ntz")} THEN 'bad_updated_at'
                    WHEN {" OR ".join(malformed(*column) for column in table.columns.items())} THEN 'bad_value'
                    ELSE 'valid' END AS outcome
        FROM {DATA_RECORDS} WHERE table_name = '{table.name}')"""


def valid_records_sql(table: Table, more: str = "batch_ts") -> str:
    """Return a subquery for a table's valid records, selecting its columns plus the expressions in ``more``."""
    return f"(SELECT {', '.join(table.columns)}, {more} FROM {validation_outcomes_sql(table)} WHERE outcome = 'valid')"


RECORD_OUTCOMES = " UNION ALL ".join(
    f"SELECT object_key, table_name, batch_ts, updated_at, outcome FROM {validation_outcomes_sql(table)}"
    for table in BUSINESS_TABLES
)

CSV_HISTORY_SCAN = f"SELECT * FROM {valid_records_sql(BILLING, 'object_key, batch_ts')}"

CSV_BATCH_SCAN = f"""
    SELECT * FROM {valid_records_sql(RATINGS, "object_key")}
    WHERE object_key IN (
        SELECT object_key FROM {HISTORY_FILES} WHERE table_name = 'customer_rating'
        QUALIFY row_number() OVER (PARTITION BY root ORDER BY batch_ts DESC, object_key DESC) = 1)"""

CSV_UNION_BY_NAME = f"""
    SELECT object_key, * EXCLUDE (object_key)
    FROM {valid_records_sql(CUSTOMERS, f"object_key, {cast_field_sql('contact_channel', 'string')} AS contact_channel")}"""

CSV_HISTORY_VALIDATION = f"""
    SELECT object_key, files.table_name, count(outcome) AS record_count,
           count(*) FILTER (outcome = 'bad_shape') AS bad_shape,
           count(*) FILTER (outcome = 'bad_updated_at') AS bad_updated_at,
           count(*) FILTER (outcome = 'bad_value') AS bad_value,
           count(*) FILTER (outcome = 'valid') AS valid_count
    FROM {HISTORY_FILES} files LEFT JOIN ({RECORD_OUTCOMES}) USING (object_key)
    GROUP BY ALL"""

CSV_TYPE_INFERENCE = rf"""
    WITH header_fields AS (
        SELECT object_key, generate_subscripts(names, 1)::INT AS column_position, unnest(names) AS column_name
        FROM {_HEADERS}),
    cells AS (
        SELECT header_fields.*, fields[column_position] AS cell, cell NOT IN {MISSING_TOKENS_SQL} AS is_value
        FROM header_fields LEFT JOIN (FROM {DATA_RECORDS} WHERE right_shape) USING (object_key))
    SELECT object_key, column_position, column_name,
           count(*) FILTER (NOT is_value) AS missing_count, count(*) FILTER (is_value) AS value_count,
           CASE WHEN value_count = 0 THEN 'empty'
                WHEN bool_and(regexp_full_match(cell, '-?[0-9]{{1,18}}')) THEN 'integer'
                WHEN bool_and(regexp_full_match(cell, '-?[0-9]+(\.[0-9]+)?')) FILTER (is_value) THEN 'float'
                ELSE 'text' END AS inferred_type
    FROM cells GROUP BY object_key, column_position, column_name"""

CSV_SCHEMA_DRIFT = f"""
    WITH pairs AS (
        SELECT *, lag(object_key) OVER runs AS previous_key, lag(names) OVER runs AS earlier FROM {_HEADERS}
        WINDOW runs AS (PARTITION BY root, table_name ORDER BY batch_ts, object_key))
    SELECT object_key, table_name, previous_key,
           coalesce(array_to_string(list_sort(list_distinct([n FOR n IN names IF n NOT IN earlier])), ','), '')
             AS added_columns,
           coalesce(array_to_string(list_sort(list_distinct([n FOR n IN earlier IF n NOT IN names])), ','), '')
             AS removed_columns,
           list_filter(names, lambda n, i: n IN earlier AND list_position(names, n) = i)
             <> list_filter(earlier, lambda n, i: n IN names AND list_position(earlier, n) = i) AS reordered
    FROM pairs WHERE names <> earlier"""

BACKUP_FILE_CATALOG = f"""
    SELECT object_key,
           CASE WHEN root IS NOT NULL THEN 'history' WHEN object_key LIKE '%/' THEN 'marker' ELSE 'other' END
             AS kind,
           table_name, batch_ts, batch_ts - INTERVAL 330 MINUTE AS batch_ts_utc,
           strftime(batch_ts, '%Y%m%d_%H%M%S') AS batch_id, count(*) FILTER (record_no > 0) AS record_count,
           sum(strlen(record_text) + 1)::BIGINT AS byte_count
    FROM backup_files LEFT JOIN {HISTORY_FILES} USING (object_key)
    GROUP BY ALL"""
