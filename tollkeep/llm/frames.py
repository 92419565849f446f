"""DataFrame helpers shared by the corpus operators."""

import uuid
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tollkeep.operators.joins import salted_join, broadcast_or_salted_join
from tollkeep.operators.skew import find_hot_keys


def sanitized_text(column: str = "text") -> Column:
    """Return a text column with nulls converted to empty strings and invalid UTF-8 to replacement characters."""
    return F.make_valid_utf8(F.coalesce(F.col(column).cast("string"), F.lit(""))).alias(
        "text"
    )


def long_id(column: str = "doc_id") -> Column:
    """Cast an integer ID column of any width to long."""
    return F.col(column).cast("long").alias(column)


def document_key() -> Column:
    """Build a composite key of ID and text hash to distinguish documents with null or duplicate IDs."""
    return F.struct(long_id(), F.xxhash64(sanitized_text()).alias("text_hash"))


def temp_column_name() -> str:
    """Generate a temporary column name that does not collide with the caller's columns."""
    return f"_{uuid.uuid4().hex}"


def exclude_documents(docs: DataFrame, keys: DataFrame) -> DataFrame:
    """Remove the rows whose :func:`document_key` appears in the single-column DataFrame ``keys``.

    The texts are not shuffled as long as the measured size of ``keys`` is small enough to broadcast.
    """
    join_key = temp_column_name()
    keyed_docs = docs.withColumn(join_key, document_key())
    return broadcast_or_salted_join(
        keyed_docs, keys.toDF(join_key).distinct(), [join_key], [join_key], "anti"
    ).drop(join_key)


def bounded_sample(df: DataFrame, max_rows: int, *keys: str) -> DataFrame:
    """Sample at most ``max_rows`` rows by a hash of ``keys``. The result is independent of partitioning."""
    key_hash = F.xxhash64(*keys)
    candidates = df.filter(F.pmod(key_hash, F.lit(max(df.count(), 1))) < 2 * max_rows)
    return candidates.orderBy(key_hash).limit(max_rows)


def salted_lookup_join(
    facts: DataFrame,
    dimension: DataFrame,
    on: Sequence[str],
    salt_columns: Sequence[str],
    how: str = "inner",
) -> DataFrame:
    """Join materialized facts to a dimension with one row per key, salting hot keys by ``salt_columns``."""
    return salted_join(facts, dimension, find_hot_keys(facts, on), salt_columns, how)
