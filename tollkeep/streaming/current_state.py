"""Incremental maintenance of a table's current state from streaming deltas."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tollkeep.operators.versions import get_latest_per_key
from tollkeep.plans.history.state import open_current_state_table
from tollkeep.streaming.runner import StreamingJob, expire_old_versions
from tollkeep.tables import Table


class LatestState(StreamingJob):
    """Maintains a stored table with the latest row for each key of ``table``.

    The batch deduplication logic runs unchanged as a streaming aggregation. Spark's state store holds the latest
    row per key and emits only the keys updated by a micro-batch, so cost scales with delta size, not table size.
    """

    state_grows_with_data = True

    def __init__(
        self,
        spark: SparkSession,
        state_dir: str,
        table: Table,
        state_partitions: int | None = None,
    ):
        super().__init__(spark, state_dir, state_partitions)
        self._stored = open_current_state_table(
            spark, f"{state_dir}/{table.name}", table
        )

    def start(self, deltas_df: DataFrame, *, poll: bool = False) -> StreamingQuery:
        """Upsert the available deltas, and keep polling for new ones if ``poll`` is set."""
        latest_df = get_latest_per_key(deltas_df, self._stored.keys)
        return self._run(
            latest_df.writeStream.outputMode("update").foreachBatch(self._store), poll
        )

    def read(self) -> DataFrame:
        """Read the current rows."""
        return self._stored.read()

    def _store(self, batch_df: DataFrame, batch_id: int) -> None:
        self._stored.upsert(batch_df)
        expire_old_versions([self._stored], batch_id)
