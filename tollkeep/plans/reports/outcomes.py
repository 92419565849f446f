"""The outcome of each rating report run, stored alongside the reports.

Without this record, a run with nothing to report is indistinguishable from a failed run.
"""

from collections.abc import Mapping
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tollkeep.plans.current import get_batch_rows
from tollkeep.plans.reports.ratings import RATING_AVERAGES, publish_run_ratings
from tollkeep.runtime import create_small_dataframe
from tollkeep.sources.interfaces import HistorySource
from tollkeep.sources.locations import exclude_lost_runs
from tollkeep.sources.published import ReportStore
from tollkeep.sources.stored_table import StoredTable
from tollkeep.tables import CUSTOMERS, NO_NEW_DATA, RATINGS

PUBLISHED = "published"
NO_ANALYSIS = "no analysis performed"
NO_NOTICE = "failed: no notice"
MISSING_FILE = "failed: missing file"

_INPUT_TABLES = (RATINGS, CUSTOMERS)
_SCHEMA = (
    "batch_ts timestamp_ntz, status string, report_rows bigint, report_path string"
)


class RatingOutcomes:
    """Stores one row per run with its ``status`` and, if published, its ``report_rows`` and ``report_path``."""

    def __init__(self, reports: ReportStore):
        self._reports = reports
        self._stored = StoredTable(
            reports.spark,
            f"{reports.path}/customer_rating_outcomes",
            _SCHEMA,
            ["batch_ts"],
        )

    def read(self) -> DataFrame:
        """Read all recorded run outcomes."""
        return self._stored.read()

    def record(
        self, statuses: Mapping[datetime, str], row_counts: Mapping[datetime, int]
    ) -> None:
        """Upsert the given run outcomes. A published run missing from ``row_counts`` defaults to zero rows."""
        rows = [
            (
                (
                    run_time,
                    status,
                    row_counts.get(run_time, 0),
                    self._reports.run_path(RATING_AVERAGES, run_time),
                )
                if status == PUBLISHED
                else (run_time, status, None, None)
            )
            for run_time, status in statuses.items()
        ]
        self._stored.upsert(
            create_small_dataframe(self._reports.spark, rows, _SCHEMA).coalesce(1)
        )


def publish_announced_runs(
    notices: DataFrame, histories: HistorySource, reports: ReportStore
) -> DataFrame:
    """Publish the rating report for every eligible run in ``notices`` and return all stored outcomes.

    A run fails if its rating or customer delta has no notice, or has a notice but the data is missing. It is skipped
    if either input had no new data. Subsequent calls leave published runs unchanged and retry the others.
    """
    outcomes = RatingOutcomes(reports)
    published = outcomes.read().filter(F.col("status") == PUBLISHED)
    has_data = (
        f"any(IF(table_name = '{table.name}', data_path <> '{NO_NEW_DATA}', NULL))"
        for table in _INPUT_TABLES
    )
    pending_runs = (
        notices.groupBy("batch_ts")
        .agg(*map(F.expr, has_data))
        .join(published, "batch_ts", "anti")
        .collect()
    )
    batches = get_batch_rows(reports.spark, exclude_lost_runs(histories), _INPUT_TABLES)
    input_counts = dict(
        batches.groupBy("batch_ts").agg(F.count_distinct("table_name")).collect()
    )

    def get_status(run_time: datetime, *has_data_flags: bool | None) -> str:
        if None in has_data_flags:
            return NO_NOTICE
        if not all(has_data_flags):
            return NO_ANALYSIS
        return (
            PUBLISHED
            if input_counts.get(run_time) == len(_INPUT_TABLES)
            else MISSING_FILE
        )

    statuses = {row.batch_ts: get_status(*row) for row in pending_runs}
    ready_runs = [run_time for run_time in statuses if statuses[run_time] == PUBLISHED]
    row_counts = (
        publish_run_ratings(histories, reports, ready_runs)
        .groupBy("batch_ts")
        .count()
        .collect()
        if ready_runs
        else []
    )
    outcomes.record(statuses, dict(row_counts))
    return outcomes.read()
