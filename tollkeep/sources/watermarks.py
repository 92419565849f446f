"""Per-table backup watermarks and the manifest of committed batches."""

import json
import threading
from collections import defaultdict
from collections.abc import Mapping, Sequence
from dataclasses import asdict, dataclass, replace
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tollkeep.functions.times import EPOCH
from tollkeep.runtime import create_small_dataframe
from tollkeep.sources.files import CommitLog, HadoopPath, to_json_lines
from tollkeep.tables import NO_NEW_DATA, WATERMARK_SCHEMA, to_ddl

COMMITS_PER_SNAPSHOT = 200

MANIFEST_COLUMNS = {
    "batch_id": "string",
    "table_name": "string",
    "old_watermark": "timestamp_ntz",
    "new_watermark": "timestamp_ntz",
    "row_count": "bigint",
    "status": "string",
    "data_path": "string",
}


@dataclass(frozen=True)
class ManifestEntry:
    """The result of one backup run for one table.

    ``data_path`` is relative to the destination, and null for an empty batch. ``lost`` invalidates an earlier
    entry for the same run whose batch is missing.
    """

    batch_id: str
    table_name: str
    old_watermark: datetime
    new_watermark: datetime
    row_count: int
    data_path: str | None
    file_format: str
    schema_json: str
    lost: bool = False

    @property
    def schema(self) -> StructType:
        """The schema the batch was written with."""
        return StructType.fromJson(json.loads(self.schema_json))

    @property
    def status(self) -> str:
        """The batch status: ``written`` or ``no new data``."""
        return "written" if self.row_count else NO_NEW_DATA


def build_manifest_df(
    spark: SparkSession, entries: Sequence[ManifestEntry]
) -> DataFrame:
    """Convert manifest entries to a DataFrame with one row per run and table."""
    rows = [[getattr(entry, name) for name in MANIFEST_COLUMNS] for entry in entries]
    return create_small_dataframe(spark, rows, to_ddl(MANIFEST_COLUMNS))


def _parse_line(line: str) -> dict:
    def parse_timestamps(fields: dict) -> dict:
        timestamp_keys = {
            "last_run_date",
            "old_watermark",
            "new_watermark",
        } & fields.keys()
        return fields | {
            name: fields[name] and datetime.fromisoformat(fields[name])
            for name in timestamp_keys
        }

    return json.loads(line, object_hook=parse_timestamps)


class WatermarkStore:
    """Stores the watermarks of one backup job.

    Each commit writes a new JSON file with one row per table. The rows also include the corresponding manifest
    entries, so a batch becomes visible atomically with its watermark update. All entries are periodically
    written to a snapshot, so opening the store does not require replaying every commit.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self._log = CommitLog(spark, path)
        self._snapshots = HadoopPath(spark, f"{path}/snapshots")
        self._lock = threading.RLock()
        self._entries: list[ManifestEntry] = []
        self._commits_read = 0

    def current(self) -> dict[str, datetime | None]:
        """Return the stored watermark of every table."""
        with self._lock:
            return self._after(len(self._log))

    def get(self, table_name: str) -> datetime:
        """Return a table's watermark, or 1970-01-01 if it has never been backed up."""
        return self.current().get(table_name) or EPOCH

    def read(self) -> DataFrame:
        """Read the store as ``table_name`` and ``last_run_date``. Later commits do not affect the DataFrame."""
        with self._lock:
            commit_count = len(self._log)
        if not commit_count:
            return create_small_dataframe(self.spark, [], WATERMARK_SCHEMA)
        return self.spark.read.schema(WATERMARK_SCHEMA).json(
            self._log.path(commit_count - 1)
        )

    def start_from(self, watermarks_df: DataFrame) -> None:
        """Initialize the store from a watermark table with one row per table, unless it already has commits."""
        with self._lock:
            if not len(self._log):
                self.upsert(
                    dict(watermarks_df.select("table_name", "last_run_date").collect())
                )

    def upsert(
        self,
        watermarks: Mapping[str, datetime | None],
        entries: Sequence[ManifestEntry] = (),
    ) -> dict[str, datetime | None]:
        """Atomically upsert ``watermarks`` and record ``entries``. Return the previous watermarks."""
        with self._lock:
            commit_number = len(self._log)
            previous_watermarks = self._after(commit_number)
            rows = (
                {
                    "table_name": name,
                    "last_run_date": watermark,
                    "commit": commit_number,
                    "manifest": [
                        asdict(entry) for entry in entries if entry.table_name == name
                    ],
                }
                for name, watermark in {**previous_watermarks, **watermarks}.items()
            )
            self._log.write(commit_number, to_json_lines(rows))
            if self._commits_read == commit_number:
                self._entries += entries
                self._commits_read += 1
            if (commit_number + 1) % COMMITS_PER_SNAPSHOT == 0:
                self._write_snapshot(commit_number + 1)
            return previous_watermarks

    def manifest(self) -> list[ManifestEntry]:
        """List the committed runs, oldest first. Runs repeated after a watermark rollback are deduplicated."""
        return [entry for entry in self._all_entries() if not entry.lost]

    def retire(self, lost_entries: Sequence[ManifestEntry]) -> dict[str, datetime]:
        """Atomically mark batches as lost and roll back watermarks to the start of the missing data.

        Return the earliest gap start for each table with a gap, existing or new, that no later run has backfilled.
        """
        with self._lock:
            retired_entries = [replace(entry, lost=True) for entry in lost_entries]
            entries = [
                entry for entry in self._all_entries() if entry not in lost_entries
            ] + retired_entries
            gap_starts = _find_open_gaps(entries)
            if retired_entries:
                self.upsert(
                    {
                        name: min(start, self.get(name))
                        for name, start in gap_starts.items()
                    },
                    retired_entries,
                )
            return gap_starts

    def _all_entries(self) -> list[ManifestEntry]:
        with self._lock:
            commit_count = len(self._log)
            self._read_snapshot(commit_count)
            unread_paths = [
                self._log.path(commit_number)
                for commit_number in range(self._commits_read, commit_count)
            ]
            if unread_paths:
                rows = [
                    _parse_line(line.value)
                    for line in self.spark.read.text(unread_paths).collect()
                ]
                rows.sort(key=lambda row: row["commit"])
                self._entries += [
                    ManifestEntry(**entry) for row in rows for entry in row["manifest"]
                ]
                self._commits_read = commit_count
            entries_by_run = {
                (entry.new_watermark, entry.table_name): entry
                for entry in self._entries
            }
            return [entries_by_run[run_key] for run_key in sorted(entries_by_run)]

    def _write_snapshot(self, commit_count: int) -> None:
        """Write a snapshot of all entries, with one line per distinct schema so each schema is stored only once."""
        entries_by_schema = defaultdict(list)
        for fields in map(asdict, self._all_entries()):
            entries_by_schema[fields.pop("schema_json")].append(fields)
        lines = (
            {"schema_json": schema, "entries": entries}
            for schema, entries in entries_by_schema.items()
        )
        self._snapshots.create_text(f"{commit_count:010d}.json", to_json_lines(lines))

    def _read_snapshot(self, commit_count: int) -> None:
        """Load the latest unread snapshot. A snapshot may be missing if its writer stopped right after a commit."""
        for version in range(
            commit_count - commit_count % COMMITS_PER_SNAPSHOT,
            self._commits_read,
            -COMMITS_PER_SNAPSHOT,
        ):
            if self._snapshots.has(file_name := f"{version:010d}.json"):
                self._entries = [
                    ManifestEntry(**fields, schema_json=line["schema_json"])
                    for line in map(
                        _parse_line, self._snapshots.read_text(file_name).splitlines()
                    )
                    for fields in line["entries"]
                ]
                self._commits_read = version
                return

    def _after(self, commit_count: int) -> dict[str, datetime | None]:
        lines = self._log.read(commit_count - 1).splitlines() if commit_count else []
        return {
            row["table_name"]: row["last_run_date"] for row in map(_parse_line, lines)
        }


def _find_open_gaps(entries: Sequence[ManifestEntry]) -> dict[str, datetime]:
    """Find each table's earliest timestamp in a lost batch's watermark range that no intact run covers."""
    intact_entries = sorted(
        (entry for entry in entries if not entry.lost),
        key=lambda entry: entry.old_watermark,
    )
    gap_starts = {}
    for lost_entry in (entry for entry in entries if entry.lost):
        covered_until = lost_entry.old_watermark
        for entry in intact_entries:
            if (
                entry.table_name == lost_entry.table_name
                and entry.old_watermark <= covered_until
            ):
                covered_until = max(covered_until, entry.new_watermark)
        if covered_until < lost_entry.new_watermark:
            gap_starts[lost_entry.table_name] = min(
                covered_until, gap_starts.get(lost_entry.table_name, covered_until)
            )
    return gap_starts
