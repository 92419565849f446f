"""Extract incremental changes from a source table and combine the resulting batches."""

from collections.abc import Iterable
from datetime import datetime
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tollkeep.functions.csv_text import null_if_missing
from tollkeep.functions.times import timestamp_literal


def is_changed_since(watermark: datetime) -> Column:
    """Check whether either audit timestamp is strictly after ``watermark``. Null timestamps never match.

    Uses two simple comparisons so that predicate pushdown can skip Parquet row groups.
    """
    watermark_ts = timestamp_literal(watermark)
    return (F.col("created_at") > watermark_ts) | (F.col("updated_at") > watermark_ts)


def filter_changed_since(df: DataFrame, watermark: datetime) -> DataFrame:
    """Return the rows created or updated after ``watermark``, preserving all columns and duplicates."""
    return df.filter(is_changed_since(watermark))


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def deduplicate_row_images(history: DataFrame) -> DataFrame:
    """Drop ``batch_ts`` and deduplicate row images across all batches."""
    return history.drop("batch_ts").distinct()


def nullify_missing_tokens(df: DataFrame) -> DataFrame:
    """Replace missing-value tokens with null in every string column, matching how CSV backups are read."""
    return df.withColumns(
        {name: null_if_missing(name) for name, dtype in df.dtypes if dtype == "string"}
    )
