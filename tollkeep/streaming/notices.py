"""Streaming jobs that consume the delta notifications of backup runs. Each keeps one state row per run."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tollkeep.functions.times import (
    LOCAL_ZONE,
    TimestampStyle,
    format_timestamp,
    to_local_time,
)
from tollkeep.plans.reports.ratings import RATING_AVERAGES, publish_run_ratings
from tollkeep.runtime import create_small_dataframe, scratch_scope
from tollkeep.sources.locations import open_history_source
from tollkeep.sources.published import ReportStore
from tollkeep.sources.stored_table import StoredTable
from tollkeep.streaming.runner import StreamingJob
from tollkeep.tables import CUSTOMERS, NO_NEW_DATA, RATINGS, to_ddl

RATING_INPUTS = (RATINGS.name, CUSTOMERS.name)
DEFAULT_INPUT_TIMEOUT = timedelta(seconds=300)

# State is only one row per run, so a cluster's default of thousands of state stores would be wasteful.
_STATE_PARTITIONS = 2

_STATUS_SCHEMA = "batch_ts timestamp_ntz, table_name string, first_posted_at timestamp_ntz, posted_stamp string, status string"


class RatingReportTrigger(StreamingJob):
    """Publishes each run's rating report once, as soon as notifications for both input deltas have arrived.

    A run is recorded after its report is published. After a failure in between, the retry republishes the report
    under the same timestamp.
    """

    def __init__(
        self,
        spark: SparkSession,
        state_dir: str,
        history_dir: str,
        reports: ReportStore,
    ):
        super().__init__(spark, state_dir, _STATE_PARTITIONS)
        self._history_dir = history_dir
        self._reports = reports
        self._reported = StoredTable(
            spark,
            f"{state_dir}/reported",
            to_ddl({"batch_ts": "timestamp_ntz", **RATING_AVERAGES.columns}),
        )

    def start(self, notifications: DataFrame, *, poll: bool = False) -> StreamingQuery:
        """Process the available notifications. If ``poll`` is set, keep polling for new ones."""
        ready_runs = (
            notifications.filter(
                F.col("table_name").isin(*RATING_INPUTS)
                & (F.col("data_path") != NO_NEW_DATA)
            )
            .groupBy("batch_ts")
            .agg(
                *(
                    F.expr(f"any(table_name = '{name}') AS {name}")
                    for name in RATING_INPUTS
                )
            )
            .filter(" AND ".join(RATING_INPUTS))
        )
        return self._run(
            ready_runs.writeStream.outputMode("update").foreachBatch(self._report), poll
        )

    def read(self) -> DataFrame:
        """Read the rows of all reports published so far."""
        return self._reported.read().filter("connection_type IS NOT NULL")

    def _report(self, ready_runs: DataFrame, _: int) -> None:
        pending_runs = (
            ready_runs.select("batch_ts")
            .join(self._reported.read(), "batch_ts", "anti")
            .collect()
        )
        if not pending_runs:
            return
        with scratch_scope():
            history_source = open_history_source(self.spark, self._history_dir)
            report_df = publish_run_ratings(
                history_source, self._reports, [run.batch_ts for run in pending_runs]
            )
            runs_df = create_small_dataframe(
                self.spark, pending_runs, "batch_ts timestamp_ntz"
            )
            self._reported.append(runs_df.join(report_df, "batch_ts", "left"))


class InputTimeoutMonitor(StreamingJob):
    """Tracks the status of each run's two rating inputs: ``in time``, ``timed out`` or still ``missing``."""

    def __init__(
        self,
        spark: SparkSession,
        state_dir: str,
        *,
        timeout: timedelta = DEFAULT_INPUT_TIMEOUT,
        zone: str = LOCAL_ZONE,
    ):
        super().__init__(spark, state_dir, _STATE_PARTITIONS)
        self._wait = timeout
        self._zone = zone
        self._status = StoredTable(
            spark, f"{state_dir}/status", _STATUS_SCHEMA, ["batch_ts", "table_name"]
        )

    def start(self, notifications: DataFrame, *, poll: bool = False) -> StreamingQuery:
        """Update the status from the available notifications. If ``poll`` is set, keep polling for new ones."""
        first_notifications = notifications.groupBy("batch_ts").agg(
            *(
                F.expr(f"min(IF(table_name = '{name}', posted_at_utc, NULL)) AS {name}")
                for name in RATING_INPUTS
            )
        )
        return self._run(
            first_notifications.writeStream.outputMode("update").foreachBatch(
                self._update
            ),
            poll,
        )

    def read(self) -> DataFrame:
        """Read the status of both inputs of every run seen so far."""
        return self._status.read()

    def _update(self, first_notifications: DataFrame, _: int) -> None:
        posted_at = to_local_time(F.col("posted_at_utc"), self._zone)
        status = (
            F.when(posted_at.isNull(), "missing")
            .when(posted_at > F.col("batch_ts") + F.lit(self._wait), "timed out")
            .otherwise("in time")
        )
        self._status.upsert(
            first_notifications.unpivot(
                "batch_ts", RATING_INPUTS, "table_name", "posted_at_utc"
            ).select(
                "batch_ts",
                "table_name",
                posted_at.alias("first_posted_at"),
                F.substring_index(
                    format_timestamp(posted_at, TimestampStyle.DASHED), ".", 1
                ).alias("posted_stamp"),
                status.alias("status"),
            )
        )
