"""Expressions for parsing CSV backups: record splitting, missing values and per-type format validation."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from tollkeep.functions.sql_text import quote_identifier, string_literal

# Field values that represent null in a CSV backup. The whole field must match, including case and whitespace.
MISSING_TOKENS = (
    "",
    "NA",
    "N/A",
    "n/a",
    "NULL",
    "null",
    "None",
    "NaN",
    "nan",
    "-NaN",
    "-nan",
    "<NA>",
    "#NA",
    "#N/A",
    "#N/A N/A",
    "1.#IND",
    "-1.#IND",
    "1.#QNAN",
    "-1.#QNAN",
)
MISSING_TOKEN_LIST = f"({', '.join(map(string_literal, MISSING_TOKENS))})"

# Possessive quantifiers keep matching linear in time and avoid stack overflows on long fields.
_QUOTED_TEXT = r'[^"]*+(?:""[^"]*+)*+'
_FIELD = rf'(?:"{_QUOTED_TEXT}"|[^",\r\n]*+)'
_WELL_FORMED = rf"\A{_FIELD}(?:,{_FIELD})*+\z"
_FIELD_CONTENT = rf'"?+((?<="){_QUOTED_TEXT}|[^,]*+)"?,'
_UNCLOSED_QUOTE = rf'\A(?:{_FIELD},)*+"{_QUOTED_TEXT}\z'

# Required format for each type. Spark's casts alone would also accept padding, signs,
# exponents, time zones and partial dates.
_INTEGER = r"-?\d+(?:\.0)?"
_DATE = r"(?!0000)\d{4}-\d\d-\d\d"
_PATTERNS_BY_TYPE = {
    "int": _INTEGER,
    "bigint": _INTEGER,
    "decimal(18,2)": r"-?\d+(?:\.\d\d?)?",
    "date": _DATE,
    "timestamp_ntz": _DATE + r"(?: \d\d:\d\d:\d\d(?:\.\d{1,6})?)?",
}


def is_missing_token(column: str) -> Column:
    """Return whether a string column equals a missing-value token. Null input returns null."""
    return F.expr(f"{quote_identifier(column)} IN {MISSING_TOKEN_LIST}")


def null_if_missing(column: str) -> Column:
    """Replace missing-value tokens in a string column with null."""
    return F.expr(
        f"IF({quote_identifier(column)} IN {MISSING_TOKEN_LIST}, NULL, {quote_identifier(column)})"
    )


def split_record(column: str) -> Column:
    """Split a CSV record into fields, or return null if it is malformed.

    Enclosing quotes are removed. Doubled quotes are left for :func:`unescape`, which avoids the cost of
    unescaping unused fields.
    """
    record = quote_identifier(column)
    return F.expr(f"""
        CASE WHEN NOT (contains({record}, '"') OR contains({record}, '\\n') OR contains({record}, '\\r'))
               THEN split({record}, ',')
             WHEN {record} RLIKE {string_literal(_WELL_FORMED)}
               THEN regexp_extract_all({record} || ',', {string_literal(_FIELD_CONTENT)})
        END""")


def unescape(field: Column) -> Column:
    """Unescape doubled quotes in a field returned by :func:`split_record`."""
    return F.replace(field, F.lit('""'), F.lit('"'))


def is_well_formed(record: Column) -> Column:
    """Return whether every field is either fully quoted or contains no quotes or line breaks."""
    return record.rlike(_WELL_FORMED)


def has_unclosed_quote(line: Column) -> Column:
    """Return whether ``line`` is a prefix of a well-formed record and ends inside a quoted field."""
    return line.rlike(_UNCLOSED_QUOTE)


def parse_field(column: str, sql_type: str) -> Column:
    """Parse a string column as ``sql_type``. Missing, malformed and overflowing values all become null."""
    if sql_type == "string":
        return null_if_missing(column)
    text = quote_identifier(column)
    pattern = string_literal(rf"\A{_PATTERNS_BY_TYPE[sql_type]}\z")
    cast_input = (
        f"substring_index({text}, '.', 1)" if sql_type in ("int", "bigint") else text
    )
    return F.expr(
        f"IF({text} RLIKE {pattern}, try_cast({cast_input} AS {sql_type}), NULL)"
    )


def cast_strictly(column: str, sql_type: str) -> Column:
    """Cast a string column to ``sql_type``, failing the job if a non-missing value cannot be cast.

    A plain cast returns null when ANSI mode is off, and a null ``updated_at`` would rank as the latest row version.
    """
    text = quote_identifier(column)
    error_expr = f"raise_error({string_literal(f'Malformed {column}: ')} || {text})"
    return F.expr(
        f"coalesce(try_cast({text} AS {sql_type}), IF({text} NOT IN {MISSING_TOKEN_LIST}, {error_expr}, NULL))"
    )
