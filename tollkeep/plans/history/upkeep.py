"""History compaction and retention, which reduce storage while preserving the rebuilt state."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tollkeep.errors import RowCountMismatchError
from tollkeep.functions.sql_text import quote_identifier
from tollkeep.functions.times import timestamp_literal
from tollkeep.operators.versions import get_latest_per_key
from tollkeep.sources.stored_table import StoredTable
from tollkeep.tables import Table


def compact_history(history: DataFrame, destination: StoredTable) -> DataFrame:
    """Write and return deduplicated row versions, each with its first and last batch and number of ``copies``.

    The table is published only if the sum of ``copies`` in the written files equals the history's row count.
    """

    def validate_row_count(written_df: DataFrame) -> None:
        expected = history.count()
        actual = written_df.selectExpr("coalesce(sum(copies), 0)").first()[0]
        if actual != expected:
            raise RowCountMismatchError(
                f"The compacted table accounts for {actual} of {expected} rows"
            )

    compacted = history.groupBy(
        *map(quote_identifier, history.drop("batch_ts").columns)
    ).agg(
        F.expr("min(batch_ts) AS first_batch_ts"),
        F.expr("max(batch_ts) AS last_batch_ts"),
        F.expr("count(*) AS copies"),
    )
    return destination.replace(compacted, check=validate_row_count)


def apply_history_retention(
    history: DataFrame, table: Table, cut_off: datetime, destination: StoredTable
) -> DataFrame:
    """Write and return the history with all batches before ``cut_off`` collapsed to the latest row per key.

    This base snapshot (``in_base``) and the unchanged later batches are published together. Point-in-time restores
    at or after the cut-off are unaffected. The output can be used as input to another retention run.
    """
    df = history.drop("in_base")
    is_before_cut_off = F.col("batch_ts") < timestamp_literal(cut_off)
    retained = df.filter(~is_before_cut_off).unionByName(
        get_latest_per_key(df.filter(is_before_cut_off), [table.key])
    )
    return destination.replace(
        retained.withColumn("in_base", is_before_cut_off), partition_by=["in_base"]
    )
