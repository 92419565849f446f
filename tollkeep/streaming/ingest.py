"""Exactly-once streaming ingestion of deltas and raw backup files into history tables."""

from collections.abc import Mapping, Sequence
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from tollkeep.functions.billing import total_amount
from tollkeep.operators.deltas import union_by_name
from tollkeep.runtime import cached, run_in_parallel, scratch_scope
from tollkeep.sources.backup_store import BackupStore
from tollkeep.sources.locations import StoredHistorySource
from tollkeep.sources.raw_backups import QUARANTINE_SCHEMA, RawBackups
from tollkeep.sources.stored_table import StoredTable
from tollkeep.streaming.runner import (
    StreamingJob,
    expire_old_versions,
    read_notification_stream,
    may_be_uncommitted,
)
from tollkeep.tables import BUSINESS_TABLES, DEFAULT_ID_TYPE, Table

MAX_FILES_PER_TRIGGER = 10_000


class DeltaIngest(StreamingJob):
    """Appends every row of a delta stream to a history table under ``state_dir`` that reports can read.

    The table tracks its last committed micro-batch, so retries are idempotent.
    """

    def __init__(self, spark: SparkSession, state_dir: str, table: Table):
        super().__init__(spark, state_dir)
        self.table = table
        self._history = StoredTable(
            spark, f"{state_dir}/{table.name}", table.history_schema
        )

    def start(self, deltas: DataFrame, *, poll: bool = False) -> StreamingQuery:
        """Append the available deltas. If ``poll`` is set, keep polling for new ones."""
        if may_be_uncommitted(deltas):
            raise ValueError(
                "A store's files include failed runs, whose rows would come twice. Use follow(store)."
            )
        writer = deltas.writeStream.foreachBatch(
            lambda df, batch_id: _append_idempotently({self._history: df}, batch_id)
        )
        return self._run(writer, poll)

    def follow(self, store: BackupStore, *, poll: bool = False) -> StreamingQuery:
        """Append a backup store's committed batches. If ``poll`` is set, keep polling for new ones."""
        return ParquetMirror(self.spark, self.state_dir).start(
            store, [self.table], poll=poll
        )

    def read(self) -> DataFrame:
        """Read the history ingested so far."""
        return self._history.read()


def compute_billing_batch_totals(billing_history: DataFrame) -> DataFrame:
    """Compute control totals per billing batch, to reconcile an ingested history with its source."""
    return billing_history.groupBy("batch_ts").agg(
        F.expr("count(*) AS row_count"),
        F.expr("count(DISTINCT billing_id) AS bill_count"),
        total_amount().alias("total_amount"),
        F.expr("min(updated_at) AS oldest_updated_at"),
        F.expr("max(updated_at) AS newest_updated_at"),
    )


def _append_idempotently(
    outputs: Mapping[StoredTable, DataFrame], batch_id: int
) -> None:
    """Append a micro-batch to each target table that has not already committed it."""
    if pending := [sink for sink in outputs if sink.progress("steps") <= batch_id]:
        run_in_parallel(
            pending[0].spark,
            lambda sink: sink.append(outputs[sink], {"steps": batch_id + 1}),
            pending,
        )
    expire_old_versions(outputs, batch_id)


class ParquetMirror(StreamingJob):
    """Mirrors a backup store's histories to Parquet, so that reports avoid repeatedly parsing CSV.

    The job streams the store's notifications rather than its files, so it never reads an uncommitted batch.
    Only the declared columns are copied.
    """

    def start(
        self,
        store: BackupStore,
        tables: Sequence[Table] = BUSINESS_TABLES,
        *,
        poll: bool = False,
    ) -> StreamingQuery:
        """Copy each batch that has a notification. If ``poll`` is set, keep polling for new ones."""
        sinks = {
            table: StoredHistorySource(self.spark, self.state_dir).stored(table)
            for table in tables
        }

        def copy_batches(notifications: DataFrame, batch_id: int) -> None:
            notified_paths = {
                notification.data_path for notification in notifications.collect()
            }
            outputs = {}
            for table, sink in sinks.items():
                if entries := [
                    entry
                    for entry in store.batches(table.name)
                    if entry.data_path in notified_paths
                ]:
                    declared_schema = StructType.fromDDL(table.history_schema)
                    outputs[sink] = store.read_batches(entries).to(declared_schema)
            _append_idempotently(outputs, batch_id)

        return self._run(
            read_notification_stream(store).writeStream.foreachBatch(copy_batches), poll
        )


class CsvRouter(StreamingJob):
    """Routes raw backup records to a typed history for each business table, or to a quarantine table.

    Each output tracks its last committed micro-batch, so a retry after a partial failure writes only the rest.
    """

    def __init__(
        self, spark: SparkSession, state_dir: str, id_type: str = DEFAULT_ID_TYPE
    ):
        super().__init__(spark, state_dir)
        self._id_type = id_type
        self.quarantine = StoredTable(
            spark, f"{state_dir}/quarantine", QUARANTINE_SCHEMA
        )
        self._histories = {
            table: StoredTable(
                spark,
                f"{state_dir}/{table.name}",
                table.with_ids(id_type).history_schema,
            )
            for table in BUSINESS_TABLES
        }

    def start(self, records: DataFrame, *, poll: bool = False) -> StreamingQuery:
        """Route a stream of records. Each file's records, including its header, must arrive in one micro-batch."""

        @scratch_scope()
        def route_records(batch_df: DataFrame, batch_id: int) -> None:
            self._route(RawBackups(batch_df, self._id_type), batch_id)

        return self._run(records.writeStream.foreachBatch(route_records), poll)

    def watch(self, input_dir: str, *, poll: bool = False) -> StreamingQuery:
        """Route the files that arrive under ``input_dir``. The stream contains only their paths."""

        @scratch_scope()
        def route_files(files: DataFrame, batch_id: int) -> None:
            if paths := [unquote(file.file_path) for file in files.collect()]:
                self._route(
                    RawBackups.from_folder(
                        self.spark, input_dir, paths, id_type=self._id_type
                    ),
                    batch_id,
                )

        path_stream = (
            self.spark.readStream.format("binaryFile")
            .schema(
                "path string, modificationTime timestamp, length bigint, content binary"
            )
            .options(
                recursiveFileLookup=True,
                pathGlobFilter="*.csv",
                maxFilesPerTrigger=MAX_FILES_PER_TRIGGER,
            )
            .load(input_dir)
            .select("_metadata.file_path")
        )
        return self._run(path_stream.writeStream.foreachBatch(route_files), poll)

    def history(self, table: Table) -> DataFrame:
        """Read the valid records routed to a table so far."""
        return self._histories[table].read()

    def summary(self) -> DataFrame:
        """Count the valid and rejected records per table and run, from the stored outputs."""
        valid_dfs = [
            self.history(table).selectExpr(
                f"'{table.name}' AS table_name", "batch_ts", "updated_at"
            )
            for table in BUSINESS_TABLES
        ]
        return (
            union_by_name(
                [
                    *valid_dfs,
                    self.quarantine.read().select("table_name", "batch_ts", "reason"),
                ]
            )
            .groupBy("table_name", "batch_ts")
            .agg(
                F.expr("count_if(reason IS NULL) AS valid_count"),
                F.expr("count(reason) AS rejected_count"),
                F.expr("max(updated_at) AS newest_updated_at"),
            )
        )

    def _route(self, raw_backups: RawBackups, batch_id: int) -> None:
        parsed = raw_backups.parse()
        outputs = {
            sink: parsed.history(table) for table, sink in self._histories.items()
        }
        outputs[self.quarantine] = parsed.rejected()
        with cached(parsed.rows):
            _append_idempotently(outputs, batch_id)
