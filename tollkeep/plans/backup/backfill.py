"""Backfill missed backups with a single scan of the source instead of one per run."""

from dataclasses import dataclass
from datetime import date, datetime, time, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tollkeep.functions.billing import MONEY_TOTAL_TYPE, total_amount
from tollkeep.functions.times import timestamp_literal
from tollkeep.sources.backup_store import BackupStore
from tollkeep.sources.interfaces import LiveTableSource
from tollkeep.sources.watermarks import ManifestEntry, build_manifest_df
from tollkeep.tables import BILLING, Table

_FRIDAY = 4


@dataclass(frozen=True)
class WeekdaySchedule:
    """A schedule with one run per weekday at local time ``at``, from ``first_day`` to ``last_day`` inclusive."""

    first_day: date
    last_day: date
    at: time = time(10)

    def times(self) -> list[datetime]:
        """Return the scheduled run times in chronological order."""
        days = (
            self.first_day + timedelta(offset)
            for offset in range((self.last_day - self.first_day).days + 1)
        )
        return [
            datetime.combine(day, self.at) for day in days if day.weekday() <= _FRIDAY
        ]

    def run_at_or_after(self, timestamp: Column) -> Column:
        """Return the first run time at or after ``timestamp``, using date arithmetic to avoid a calendar join."""
        offset = F.lit(datetime.combine(date.min, self.at) - datetime.min)
        candidate_date = F.date_add(
            (timestamp - offset - F.expr("INTERVAL 1 MICROSECOND")).cast("date"), 1
        )
        run_date = F.when(
            F.weekday(candidate_date) > _FRIDAY, F.next_day(candidate_date, "Monday")
        ).otherwise(candidate_date)
        return run_date.cast("timestamp_ntz") + offset


def catch_up(
    table: Table,
    source: LiveTableSource,
    destination: BackupStore,
    schedule: WeekdaySchedule,
) -> list[ManifestEntry]:
    """Backfill one batch per scheduled run after the table's watermark, and return the new manifest entries.

    Each row is assigned to a single batch: the first run at or after the later of ``created_at`` and ``updated_at``.
    All runs are committed together, so retrying an interrupted backfill rewrites the same batches.
    """
    watermark = destination.watermarks.get(table.name)
    pending_runs = [run_time for run_time in schedule.times() if run_time > watermark]
    if not pending_runs:
        return []
    changed_at = F.greatest("created_at", "updated_at")
    deltas = (
        source.changed_rows(table.name, watermark)
        .filter(changed_at <= timestamp_literal(pending_runs[-1]))
        .withColumn(
            "batch_ts",
            F.greatest(
                schedule.run_at_or_after(changed_at), timestamp_literal(pending_runs[0])
            ),
        )
    )
    entries = destination.write_batches(table.name, deltas, watermark, pending_runs)
    destination.commit(entries)
    destination.announce(table.name)
    return entries


def compute_billing_control_totals(store: BackupStore) -> DataFrame:
    """Return every committed billing run with the ``total_amount`` computed from its files."""
    runs = build_manifest_df(store.spark, store.manifest(BILLING.name))
    if entries := store.batches(BILLING.name):
        grouped_by_run = store.read_batches(entries).groupBy(
            F.col("batch_ts").alias("new_watermark")
        )
        runs = runs.join(
            grouped_by_run.agg(total_amount().alias("total_amount")),
            "new_watermark",
            "left",
        )
    else:
        runs = runs.withColumn("total_amount", F.lit(0))
    return runs.selectExpr(
        "batch_id",
        "old_watermark",
        "new_watermark",
        "row_count",
        f"CAST(coalesce(total_amount, 0) AS {MONEY_TOTAL_TYPE}) AS total_amount",
        "status",
    )
