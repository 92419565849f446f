"""Daily rating metrics from a delta stream, deduplicated so that each response is counted once."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tollkeep.operators.aggregates import aggregate_partial_means
from tollkeep.plans.analytics.ratings import select_rating_metrics
from tollkeep.sources.stored_table import StoredTable
from tollkeep.streaming.runner import StreamingJob, expire_old_versions
from tollkeep.tables import DEFAULT_ID_TYPE, RATINGS

_DAILY_SCHEMA = (
    "rating_date date, row_count bigint, value_count bigint, value_sum bigint"
)


class DailyRatings(StreamingJob):
    """Maintains a table of deduplicated responses, and the daily counts and averages derived from it.

    Deduplication uses no watermark: Spark's state store retains every response, so duplicates are detected however
    late they arrive.
    """

    state_grows_with_data = True

    def __init__(
        self,
        spark: SparkSession,
        state_dir: str,
        state_partitions: int | None = None,
        id_type: str = DEFAULT_ID_TYPE,
    ):
        super().__init__(spark, state_dir, state_partitions)
        self.responses = StoredTable(
            spark, f"{state_dir}/responses", RATINGS.with_ids(id_type).schema
        )
        self._daily = StoredTable(
            spark, f"{state_dir}/daily", _DAILY_SCHEMA, ["rating_date"]
        )

    def start(self, deltas: DataFrame, *, poll: bool = False) -> StreamingQuery:
        """Ingest the available deltas. If ``poll`` is set, keep polling for new ones."""
        new_responses = deltas.select(*RATINGS.columns).dropDuplicates()
        return self._run(new_responses.writeStream.foreachBatch(self._take_in), poll)

    def read(self) -> DataFrame:
        """Read the metrics for each ``rating_date``."""
        return select_rating_metrics(self._daily.read(), "rating_date")

    def _take_in(self, new_responses: DataFrame, batch_id: int) -> None:
        if self.responses.progress("steps") <= batch_id:
            self.responses.append(new_responses, {"steps": batch_id + 1})
        else:
            # The rows are already stored, but a retried micro-batch commits its state only if they are consumed.
            new_responses.count()

        pending_responses = self.responses.changes(self._daily.progress("responses"))
        partial_aggs = aggregate_partial_means(
            pending_responses, [F.expr("date(created_at) AS rating_date")], "rating"
        )
        self._daily.increment(partial_aggs, {"responses": self.responses.version_count})
        expire_old_versions([self.responses, self._daily], batch_id)
