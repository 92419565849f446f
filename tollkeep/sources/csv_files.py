"""Lossless CSV reading and writing.

Spark's defaults truncate timestamps to milliseconds, trim whitespace, escape with backslashes and split records at
line breaks. The options used here round-trip every value and keep the files readable by other tools.
"""

import uuid
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, DataFrameReader, DataFrameWriter
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    MapType,
    StringType,
    StructField,
    StructType,
)

from tollkeep.functions.csv_text import cast_strictly
from tollkeep.functions.sql_text import quote_identifier

# Multiline CSV is not splittable (one task reads each file), so limit the file size.
MAX_RECORDS_PER_FILE = 500_000

_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "lineSep": "\n",
}
_NESTED_TYPES = (ArrayType, MapType, StructType)

# The reader parses "" as null by default. A nullValue that never occurs in the data preserves empty strings.
_SENTINEL_VALUE = uuid.uuid4().hex


def _serialize_field(field: StructField) -> str:
    name = quote_identifier(field.name)
    if isinstance(field.dataType, BinaryType):
        return f"hex({name}) AS {name}"
    if isinstance(field.dataType, _NESTED_TYPES):
        return f"to_json({name}) AS {name}"
    return name


def _deserialize_field(field: StructField) -> Column:
    if isinstance(field.dataType, BinaryType):
        return F.unhex(quote_identifier(field.name))
    if isinstance(field.dataType, _NESTED_TYPES):
        return F.from_json(quote_identifier(field.name), field.dataType)
    return cast_strictly(field.name, field.dataType.simpleString())


def build_csv_writer(df: DataFrame) -> DataFrameWriter:
    """Build a writer for ``df`` as CSV with a header. Binary values are encoded as hex, and nested values as JSON."""
    return (
        df.selectExpr(*map(_serialize_field, df.schema))
        .write.format("csv")
        .options(
            **_CSV_OPTIONS,
            timestampNTZFormat="yyyy-MM-dd HH:mm:ss.SSSSSS",
            timestampFormat="yyyy-MM-dd HH:mm:ss.SSSSSSXXX",
            ignoreLeadingWhiteSpace=False,
            ignoreTrailingWhiteSpace=False,
            maxRecordsPerFile=MAX_RECORDS_PER_FILE,
        )
    )


def overwrite_partitions(
    writer: DataFrameWriter, path: str, partition_column: str
) -> None:
    """Overwrite only the partitions present in the data. Empty input writes no files."""
    writer.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(
        partition_column
    ).save(path)


def read_csv(
    reader: DataFrameReader | DataStreamReader,
    path: str | Sequence[str],
    schema: StructType | str,
    *partition_columns: str,
) -> DataFrame:
    """Read :func:`build_csv_writer` output as a batch or a stream, taking ``partition_columns`` from the paths.

    The read fails if a header does not match ``schema`` or a record has the wrong number of fields.
    """
    struct = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    string_schema = StructType(
        [
            StructField(name, StringType())
            for name in [*struct.names, *partition_columns]
        ]
    )
    typed_columns = {
        field.name: _deserialize_field(field)
        for field in struct
        if not isinstance(field.dataType, StringType)
    }
    has_string_columns = len(typed_columns) < len(struct)
    return (
        reader.format("csv")
        .schema(string_schema)
        .options(
            **_CSV_OPTIONS,
            multiLine=has_string_columns,
            nullValue=_SENTINEL_VALUE,
            enforceSchema=False,
            mode="FAILFAST",
        )
        .load(path)
        .withColumns(typed_columns)
    )
