"""Stream readers for landing directories, and the base class for streaming jobs."""

import threading
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from tollkeep.functions.times import parse_timestamp
from tollkeep.operators.deltas import nullify_missing_tokens
from tollkeep.runtime import override_spark_conf
from tollkeep.sources.backup_store import MANIFEST_DIR, PARTITION_COLUMN, BackupStore
from tollkeep.sources.csv_files import read_csv
from tollkeep.sources.stored_table import StoredTable
from tollkeep.tables import NOTIFICATION_SCHEMA, Table

POLL_INTERVAL = "30 seconds"
RETAINED_MICRO_BATCHES = 120

_UNCOMMITTED = "may_be_uncommitted"

ROCKSDB_STATE_STORE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

_query_start_lock = threading.Lock()


def read_backup_stream(
    spark: SparkSession, input_dir: str, table: Table, **options: str | int
) -> DataFrame:
    """Stream a table's CSV backup batches from ``input_dir``, parsing ``batch_ts`` from the partition column.

    A file stream cannot check the manifest, so it also reads batches from runs that failed before committing. This is
    safe for jobs that tolerate duplicate row versions; jobs that keep every row must use the notification stream.
    ``options``, such as ``maxFilesPerTrigger``, are passed to the file source.
    """
    df = read_csv(
        spark.readStream.options(**options), input_dir, table.schema, PARTITION_COLUMN
    )
    batch_ts = parse_timestamp(F.col(PARTITION_COLUMN)).alias(
        "batch_ts", metadata={_UNCOMMITTED: True}
    )
    return nullify_missing_tokens(df.select(*table.columns, batch_ts))


def may_be_uncommitted(deltas: DataFrame) -> bool:
    """Return whether a stream comes from :func:`read_backup_stream`."""
    return any(_UNCOMMITTED in field.metadata for field in deltas.schema)


def read_notification_stream(store: BackupStore, **options: str | int) -> DataFrame:
    """Stream the notifications that a backup publishes after each commit."""
    reader = store.spark.readStream.schema(NOTIFICATION_SCHEMA).options(
        recursiveFileLookup=True, **options
    )
    return reader.json(f"{store.path}/{MANIFEST_DIR}")


def read_csv_stream(
    spark: SparkSession, input_dir: str, schema: str, **options: str | int
) -> DataFrame:
    """Stream CSV files from ``input_dir``. The job fails if a header does not match ``schema``."""
    return read_csv(spark.readStream.options(**options), input_dir, schema)


def read_parquet_stream(
    spark: SparkSession, input_dir: str, schema: str, **options: str | int
) -> DataFrame:
    """Stream Parquet files from ``input_dir``."""
    return spark.readStream.schema(schema).options(**options).parquet(input_dir)


def expire_old_versions(tables: Iterable[StoredTable], batch_id: int) -> None:
    """Periodically expire the table versions that this run superseded.

    Runs every ``RETAINED_MICRO_BATCHES`` micro-batches and removes data superseded more than that many versions ago.
    """
    if (batch_id + 1) % RETAINED_MICRO_BATCHES == 0:
        for table in tables:
            table.expire(RETAINED_MICRO_BATCHES)


class StreamingJob:
    """Base class for streaming jobs that store their checkpoint and tables under ``state_dir``.

    ``state_partitions`` is the number of state stores, by default one per shuffle partition. Each adds overhead to
    every micro-batch, and the checkpoint fixes their number when the job first starts.
    """

    state_grows_with_data = False

    def __init__(
        self, spark: SparkSession, state_dir: str, state_partitions: int | None = None
    ):
        self.spark = spark
        self.state_dir = state_dir
        self._state_partitions = state_partitions

    def _run(self, writer: DataStreamWriter, poll: bool) -> StreamingQuery:
        """Start the query from its checkpoint.

        If ``poll`` is set, return the running query, which checks for new files every 30 seconds.
        Otherwise, process all available data and block until the query terminates.
        """
        trigger = {"processingTime": POLL_INTERVAL} if poll else {"availableNow": True}
        # A query clones the session when it starts, so the overrides stay isolated to that query.
        with _query_start_lock, override_spark_conf(self.spark, self._state_settings()):
            query = writer.trigger(**trigger).start(
                checkpointLocation=f"{self.state_dir}/checkpoint"
            )
        if not poll:
            query.awaitTermination()
        return query

    def _state_settings(self) -> dict[str, str | int]:
        """Return state store overrides. Unbounded state uses RocksDB unless the session is configured otherwise."""
        defaults = ROCKSDB_STATE_STORE_CONF if self.state_grows_with_data else {}
        settings = {
            name: value
            for name, value in defaults.items()
            if self.spark.conf.get(name, None) is None
        }
        if self._state_partitions:
            settings["spark.sql.shuffle.partitions"] = self._state_partitions
        return settings
