"""Backup storage: timestamped batches per table, and the watermarks that commit them."""

from collections import defaultdict
from collections.abc import Callable, Mapping, Sequence
from contextlib import suppress
from copy import copy
from datetime import UTC, datetime
from itertools import pairwise, takewhile

from pyspark.sql import DataFrame, DataFrameWriter, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType, TimestampNTZType

from tollkeep.errors import MissingHistoryError
from tollkeep.functions.times import TimestampStyle, parse_timestamp, timestamp_literal
from tollkeep.operators.deltas import nullify_missing_tokens, union_by_name
from tollkeep.operators.skew import find_hot_keys
from tollkeep.runtime import cached, create_small_dataframe
from tollkeep.sources.csv_files import build_csv_writer, read_csv, overwrite_partitions
from tollkeep.sources.files import HadoopPath, to_json_lines
from tollkeep.sources.interfaces import HistorySource
from tollkeep.sources.watermarks import ManifestEntry, WatermarkStore
from tollkeep.tables import NO_NEW_DATA, Table, validate_table_name

WATERMARK_DIR = "watermarks"
MANIFEST_DIR = "manifests"
PARTITION_COLUMN = "backup_stamp"


class BackupStore:
    """A directory of incremental backups with the following layout::

        <table>/backup_stamp=<stamp>/part-*.csv    the delta of each run that found changes
        watermarks/<number>.json                   one commit: all watermarks, and the batches it adds
        manifests/<stamp>/<table>.json             each run's notifications for downstream jobs

    Batches are written first and then committed. Readers use the committed manifest, so partial output from a
    failed run is not visible and is overwritten on retry.

    Args:
        spark: The Spark session.
        path: Any URI that Spark can write to.
        stamp_style: Timestamp format for run times in directory names.
        file_format: ``csv``, or ``parquet`` for large histories. One history may mix both.
        archive: External source of earlier batches, which :meth:`history` unions with the store's own.
        allow_rewind: Accept a run time before a table's watermark, e.g. to replay a past day on a copy.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        *,
        stamp_style: TimestampStyle = TimestampStyle.COMPACT,
        file_format: str = "csv",
        archive: HistorySource | None = None,
        allow_rewind: bool = False,
    ):
        if file_format not in ("csv", "parquet"):
            raise ValueError(f"Unsupported backup format: {file_format!r}")
        self.spark = spark
        self.path = path.rstrip("/")
        self.stamp_style = stamp_style
        self.file_format = file_format
        self.archive = archive
        self.allow_rewind = allow_rewind
        self.watermarks = WatermarkStore(spark, f"{self.path}/{WATERMARK_DIR}")
        self._is_wanted: Callable[[datetime], bool] = lambda run_time: True

    def write_batch(
        self,
        table_name: str,
        delta: DataFrame,
        old_watermark: datetime,
        run_time: datetime,
    ) -> ManifestEntry:
        """Write one run's delta to its partition without a shuffle, and return the entry for :meth:`commit`."""
        partition_path = f"{self._folder(table_name)}/{PARTITION_COLUMN}={self.stamp_style.format(run_time)}"
        if delta.isEmpty():
            return self._entry(table_name, delta.schema, old_watermark, run_time, 0)
        observation = Observation()
        self._writer(delta.observe(observation, F.expr("count(*) AS row_count"))).save(
            partition_path, mode="overwrite"
        )
        return self._entry(
            table_name,
            delta.schema,
            old_watermark,
            run_time,
            observation.get["row_count"],
        )

    def write_batches(
        self,
        table_name: str,
        deltas: DataFrame,
        old_watermark: datetime,
        run_times: Sequence[datetime],
    ) -> list[ManifestEntry]:
        """Write the deltas of consecutive runs in a single write. ``batch_ts`` identifies each row's run."""
        with cached(deltas):
            row_counts = dict(deltas.groupBy("batch_ts").count().collect())
            timestamped_df = deltas.join(
                self._runs({self.stamp_style.format(run): run for run in run_times}),
                "batch_ts",
            )
            # Salt large batches to distribute them across tasks; a small batch is written as a single file.
            salt = find_hot_keys(deltas, ["batch_ts"]).salt(
                ["created_at", "updated_at"]
            )
            rebalanced_df = timestamped_df.withColumn("_salt", salt).hint(
                "rebalance", PARTITION_COLUMN, "_salt"
            )
            overwrite_partitions(
                self._writer(rebalanced_df.drop("batch_ts", "_salt")),
                self._folder(table_name),
                PARTITION_COLUMN,
            )
        schema = deltas.drop("batch_ts").schema
        return [
            self._entry(
                table_name,
                schema,
                previous_watermark,
                run_time,
                row_counts.get(run_time, 0),
            )
            for previous_watermark, run_time in pairwise([old_watermark, *run_times])
        ]

    def commit(self, entries: Sequence[ManifestEntry]) -> None:
        """Make written batches visible and advance their tables' watermarks. ``entries`` must be oldest first."""
        self.watermarks.upsert(
            {entry.table_name: entry.new_watermark for entry in entries}, entries
        )

    def announce(self, table_name: str) -> None:
        """Publish a downstream notification for each committed run of a table that does not have one yet.

        This includes runs that failed after committing but before publishing their notification.
        """
        manifest_dir = HadoopPath(self.spark, f"{self.path}/{MANIFEST_DIR}")
        entries_desc = reversed(self.manifest(table_name))
        pending = list(
            takewhile(
                lambda entry: not manifest_dir.has(
                    f"{entry.batch_id}/{table_name}.json"
                ),
                entries_desc,
            )
        )
        notifications = (
            {
                "batch_ts": entry.new_watermark,
                "table_name": table_name,
                "data_path": entry.data_path or NO_NEW_DATA,
                "row_count": entry.row_count,
                "old_watermark": entry.old_watermark,
                "posted_at_utc": datetime.now(UTC).replace(tzinfo=None),
            }
            for entry in pending
        )
        if pending:
            latest_run_dir = HadoopPath(
                self.spark, manifest_dir.child(pending[0].batch_id)
            )
            latest_run_dir.create_text(
                f"{table_name}.json", to_json_lines(notifications)
            )

    def manifest(self, table_name: str | None = None) -> list[ManifestEntry]:
        """List the committed runs for one table or for all tables, oldest first."""
        return [
            entry
            for entry in self.watermarks.manifest()
            if table_name in (None, entry.table_name)
        ]

    def batches(self, table_name: str) -> list[ManifestEntry]:
        """List a table's non-empty committed batches."""
        return [entry for entry in self.manifest(table_name) if entry.row_count]

    def lost_batches(self) -> list[ManifestEntry]:
        """List the committed batches whose directories are missing or contain no data files."""

        def has_data(entry: ManifestEntry) -> bool:
            names = HadoopPath(self.spark, f"{self.path}/{entry.data_path}").names()
            return any(not name.startswith(("_", ".")) for name in names)

        return [
            entry
            for entry in self.manifest()
            if entry.row_count and not has_data(entry)
        ]

    def only_runs(self, run_filter: Callable[[datetime], bool]) -> HistorySource:
        """Return a history view that filters this store's own batches by run time."""
        view = copy(self)
        view._is_wanted = lambda run_time: self._is_wanted(run_time) and run_filter(
            run_time
        )
        return view

    def committed_run(
        self, table_name: str, run_time: datetime
    ) -> ManifestEntry | None:
        """Return a table's manifest entry for ``run_time``, or ``None`` if that run has not committed."""
        return next(
            (
                entry
                for entry in self.manifest(table_name)
                if entry.new_watermark == run_time
            ),
            None,
        )

    def read_batch(self, entry: ManifestEntry) -> DataFrame:
        """Read one run's delta with the schema it was written with. An empty delta returns an empty DataFrame."""
        if not entry.row_count:
            return create_small_dataframe(self.spark, [], entry.schema)
        return nullify_missing_tokens(self._files([entry]).drop(PARTITION_COLUMN))

    def read_batches(self, entries: Sequence[ManifestEntry]) -> DataFrame:
        """Read batches with their ``batch_ts`` and union them by column name. Missing-value tokens become null.

        Batches with the same table, file format and schema share one scan.
        """
        entries_by_layout = defaultdict(list)
        for entry in entries:
            if entry.data_path:
                entries_by_layout[
                    entry.table_name, entry.file_format, entry.schema_json
                ].append(entry)
        if not entries_by_layout:
            raise MissingHistoryError(f"No such batch has been written to {self.path}")
        return nullify_missing_tokens(
            union_by_name(map(self._scan, entries_by_layout.values()))
        )

    def history(self, table: Table) -> DataFrame:
        """Read all committed batches of a table, including archived batches.

        ``batch_ts`` is derived from the partition directory names, so filtering on it enables partition pruning.
        """
        dfs = []
        if self.archive:
            with suppress(MissingHistoryError):
                dfs.append(nullify_missing_tokens(self.archive.history(table)))
        if entries := self.batches(table.name):
            selected_entries = [
                entry for entry in entries if self._is_wanted(entry.new_watermark)
            ]
            schema = entries[-1].schema.add("batch_ts", TimestampNTZType())
            dfs.append(
                self.read_batches(selected_entries)
                if selected_entries
                else create_small_dataframe(self.spark, [], schema)
            )
        if not dfs:
            raise MissingHistoryError(f"No history of {table.name} under {self.path}")
        return union_by_name(dfs)

    def _folder(self, table_name: str) -> str:
        if table_name in (WATERMARK_DIR, MANIFEST_DIR):
            raise ValueError(
                f"The store has its own folder {table_name}; name that table with its schema"
            )
        return f"{self.path}/{validate_table_name(table_name)}"

    def _writer(self, df: DataFrame) -> DataFrameWriter:
        return (
            build_csv_writer(df)
            if self.file_format == "csv"
            else df.write.format("parquet")
        )

    def _files(self, same_layout_entries: Sequence[ManifestEntry]) -> DataFrame:
        first = same_layout_entries[0]
        paths = [f"{self.path}/{entry.data_path}" for entry in same_layout_entries]
        reader = self.spark.read.option("basePath", f"{self.path}/{first.table_name}")
        if first.file_format == "csv":
            return read_csv(reader, paths, first.schema, PARTITION_COLUMN)
        return reader.schema(first.schema.add(PARTITION_COLUMN, "string")).parquet(
            *paths
        )

    def _scan(self, same_layout_entries: Sequence[ManifestEntry]) -> DataFrame:
        run_time = (
            timestamp_literal(same_layout_entries[0].new_watermark)
            if len(same_layout_entries) == 1
            else parse_timestamp(F.col(PARTITION_COLUMN))
        )
        return (
            self._files(same_layout_entries)
            .withColumn("batch_ts", run_time)
            .drop(PARTITION_COLUMN)
        )

    def _runs(self, run_times_by_batch_id: Mapping[str, datetime]) -> DataFrame:
        """Broadcast a lookup table of runs, which is much cheaper than formatting a timestamp for every record."""
        schema = f"{PARTITION_COLUMN} string, batch_ts timestamp_ntz"
        return F.broadcast(
            create_small_dataframe(
                self.spark, list(run_times_by_batch_id.items()), schema
            )
        )

    def _entry(
        self,
        table_name: str,
        schema: StructType,
        old_watermark: datetime,
        run_time: datetime,
        row_count: int,
    ) -> ManifestEntry:
        batch_id = self.stamp_style.format(run_time)
        return ManifestEntry(
            batch_id=batch_id,
            table_name=table_name,
            old_watermark=old_watermark,
            new_watermark=run_time,
            row_count=row_count,
            data_path=(
                f"{table_name}/{PARTITION_COLUMN}={batch_id}" if row_count else None
            ),
            file_format=self.file_format,
            schema_json=schema.json(),
        )
