"""Write pages to sharded, byte-for-byte reproducible WARC archives and read them back.

Records are sorted by URL and page ID, then range-partitioned into shards of roughly equal size using deterministic
boundaries. Payloads are shuffled only once, because revisits are identified from digests alone.
Executors write to temporary files and rename them on completion. The manifest is written last and commits the
archive; readers open only the files it lists.
"""

import math
from bisect import bisect_right
from collections.abc import Callable, Iterable, Iterator
from datetime import UTC, datetime
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tollkeep.llm.frames import long_id, salted_lookup_join
from tollkeep.llm.tasks import Batches, make_arrow_udf, map_batches
from tollkeep.llm.warc_files import resolve_file_system, write_shard
from tollkeep.llm.warc_records import (
    Capture,
    Record,
    read_records,
    build_response_record,
    build_revisit_record,
)
from tollkeep.runtime import materialize, get_shuffle_partitions
from tollkeep.sources.files import HadoopPath

MANIFEST = "manifest"
MANIFEST_SCHEMA = (
    "file_name string, shard int, records long, file_bytes long, sha256 string"
)
RECORD_SCHEMA = (
    "record_id string, record_type string, page_id long, url string, date string, payload_digest string, "
    "refers_to string, payload binary, file_name string"
)

_HEADER_BYTES = 600
_COPIES_PER_ENTRY = 10_000
_MIN_SHARD_BYTES = 1 << 19
_KEYS_PER_SHARD = 16
_BATCH_BYTES = 8 << 20


def write_warc(
    pages: DataFrame,
    folder: str,
    *,
    captured_at: datetime = datetime.fromtimestamp(0, UTC),
    min_revisit_bytes: int = 0,
    shards: int | None = None,
    max_file_bytes: int = 1 << 30,
    level: int = 4,
) -> DataFrame:
    """Write one record per row of ``pages`` (``page_id``, ``url``, ``html``) and return the manifest.

    The payload is the full HTML encoded as UTF-8, with null treated as empty. Identical payloads of at least
    ``min_revisit_bytes`` are deduplicated: the page with the highest ID gets the response record and the others get
    revisit records. Null IDs rank lowest, the greatest URL breaks ties, and duplicate rows are written as revisits
    of the first copy. A null or empty URL is written as ``about:blank``. Empty input produces an empty manifest.
    Other columns are ignored.

    Args:
        folder: Output directory, which must not contain a committed archive. A failed write can be retried.
        captured_at: Timezone-aware capture timestamp used for all records.
        shards: Number of key ranges. Defaults to one per GiB of records, but smaller inputs may still use up to 64.
        max_file_bytes: Maximum compressed file size. Only a single-record file may exceed it.
        level: The gzip compression level.
    """
    spark = pages.sparkSession
    archive_path = HadoopPath(spark, folder)
    if archive_path.has(f"{MANIFEST}/_SUCCESS"):
        raise FileExistsError(f"{folder} already holds an archive")
    keyed_df = _add_payload_and_sort_key(pages)
    stats = Observation()
    entries = materialize(
        _entries(keyed_df, min_revisit_bytes).observe(
            stats, F.expr("coalesce(sum(weight), 0) AS all")
        )
    )
    total_bytes = stats.get["all"]
    shards = shards or max(
        math.ceil(total_bytes / (1 << 30)), min(64, total_bytes // _MIN_SHARD_BYTES), 1
    )
    boundaries = _sample_shard_boundaries(entries, total_bytes, shards)

    payloads = keyed_df.selectExpr("key", "-1L AS first_copy", "payload").where(
        f"length(payload) >= {min_revisit_bytes}"
    )
    combined_df = entries.drop("weight").unionByName(payloads, allowMissingColumns=True)
    sharded_df = combined_df.withColumn(
        "shard", _assign_shard(spark, boundaries)
    ).where("shard >= 0")
    sorted_df = sharded_df.repartitionById(
        len(boundaries) + 1, "shard"
    ).sortWithinPartitions("key", "first_copy")
    date = captured_at.astimezone(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")
    archive_uri = archive_path.create()

    def write_partition(batches: Batches) -> Iterator[list[tuple]]:
        rows = (row for batch in batches for row in batch.to_pylist())
        for shard, shard_rows in groupby(rows, itemgetter("shard")):
            yield list(
                write_shard(
                    archive_uri,
                    shard,
                    _serialize_records(shard_rows, date),
                    date,
                    max_file_bytes,
                    level,
                )
            )

    _map_partitions(sorted_df, write_partition, MANIFEST_SCHEMA).write.json(
        archive_path.child(MANIFEST), mode="append"
    )
    return read_manifest(spark, folder)


def read_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """Return one row per file of a committed archive, with schema :data:`MANIFEST_SCHEMA`."""
    archive_path = HadoopPath(spark, folder)
    if not archive_path.has(f"{MANIFEST}/_SUCCESS"):
        raise FileNotFoundError(f"{folder} holds no committed archive")
    return spark.read.json(archive_path.child(MANIFEST), MANIFEST_SCHEMA).distinct()


def read_warc(spark: SparkSession, folder: str) -> DataFrame:
    """Read a committed archive with schema :data:`RECORD_SCHEMA`. Corrupt or truncated files raise an error."""
    manifest = read_manifest(spark, folder)
    archive_uri = HadoopPath(spark, folder).uri()

    def read_partition(batches: Batches) -> Iterator[list[tuple]]:
        file_system, root = resolve_file_system(archive_uri)
        for entry in (row for batch in batches for row in batch.to_pylist()):
            file_name, record_count = entry["file_name"], 0
            with file_system.open_input_stream(
                f"{root}/{file_name}", compression=None
            ) as file:
                for records in _batch_records(read_records(file)):
                    record_count += len(records)
                    yield [(*record, file_name) for record in records]
            if record_count != entry["records"]:
                raise ValueError(
                    f"{file_name} holds {record_count} records, but the manifest says {entry['records']}"
                )

    return _map_partitions(
        manifest.repartition(get_shuffle_partitions(spark)),
        read_partition,
        RECORD_SCHEMA,
    )


def _add_payload_and_sort_key(pages: DataFrame) -> DataFrame:
    """Add the payload, its hash, and a string ``key`` that sorts rows by URL, page ID and payload hash."""
    payload = F.coalesce(F.col("html").cast("string"), F.lit("")).cast("binary")
    url = F.coalesce(F.make_valid_utf8(F.col("url").cast("string")), F.lit(""))
    normalized_df = pages.select(
        long_id("page_id"), url.alias("url"), payload.alias("payload")
    )
    sortable_id = F.expr(
        "coalesce(lpad(hex(page_id ^ shiftleft(1L, 63)), 16, '0'), '')"
    )
    hashed_df = normalized_df.withColumn(
        "content", F.base64(F.unhex(F.sha2("payload", 256)))
    )
    return hashed_df.withColumn("key", F.concat_ws("\0", "url", sortable_id, "content"))


def _entries(keyed_df: DataFrame, min_revisit_bytes: int) -> DataFrame:
    """Build write entries for each distinct row: its number of ``copies`` and the ``original`` they revisit, if any.

    Heavily duplicated rows are split into several entries, which may be assigned to different shards. Payloads
    smaller than ``min_revisit_bytes`` are stored inline in their entries.
    """
    digests = keyed_df.selectExpr(
        "key",
        "page_id",
        "url",
        "content",
        "unhex(sha1(payload)) AS sha1",
        "bigint(length(payload)) AS payload_bytes",
        f"IF(length(payload) < {min_revisit_bytes}, payload, NULL) AS payload",
    )
    distinct_df = materialize(digests.groupBy(*digests.columns).count())
    originals = (
        distinct_df.where("payload IS NULL")
        .groupBy("content")
        .agg(
            F.expr("max(struct(page_id, url, key)) AS original"),
            F.expr("sum(count) AS sharing"),
        )
        .where("sharing > 1")
    )
    has_payload = "first_copy = 0 AND coalesce(original.key, key) = key"
    return (
        salted_lookup_join(distinct_df, originals, ["content"], ["key"], "left")
        .withColumn(
            "first_copy",
            F.expr(f"explode(sequence(0L, count - 1, {_COPIES_PER_ENTRY}L))"),
        )
        .withColumn("copies", F.expr(f"least(count - first_copy, {_COPIES_PER_ENTRY})"))
        .withColumn(
            "weight",
            F.expr(f"copies * {_HEADER_BYTES} + IF({has_payload}, payload_bytes, 0)"),
        )
        .drop("content", "count", "sharing")
    )


def _sample_shard_boundaries(
    entries: DataFrame, total_bytes: int, shards: int
) -> list[tuple[str, int]]:
    """Return the lower bound of every shard after the first, sampling about ``_KEYS_PER_SHARD`` entries per shard.

    Sampling is hash-based and weighted by entry size. Spark's built-in range sampling would differ between runs.
    """
    bytes_per_sample = max(total_bytes // (shards * _KEYS_PER_SHARD), 1)
    sampled_df = entries.where(
        f"pmod(xxhash64(key, first_copy), {bytes_per_sample}) < weight"
    )
    sample = sorted(sampled_df.select("key", "first_copy", "weight").collect())
    weights = np.array([max(row.weight, bytes_per_sample) for row in sample], float)
    shard_ids = (np.cumsum(weights) - weights) * shards // max(weights.sum(), 1)
    return [
        tuple(sample[index + 1][:2]) for index in np.flatnonzero(np.diff(shard_ids))
    ]


def _assign_shard(spark: SparkSession, boundaries: list[tuple[str, int]]) -> Column:
    """Return each row's shard ID. Duplicate payload rows within a batch get -1 and need not be shuffled."""
    broadcast_boundaries = spark.sparkContext.broadcast(boundaries)

    def find_shard_ids(keys: pa.Array, first_copies: pa.Array) -> pa.Array:
        shard_ids = np.full(len(keys), -1, np.int32)
        last_indices = {
            pair: index
            for index, pair in enumerate(
                zip(keys.to_pylist(), first_copies.to_pylist())
            )
        }
        for (key, first_copy), index in last_indices.items():
            shard_ids[index] = bisect_right(
                broadcast_boundaries.value, (key, max(first_copy, 0))
            )
        return pa.array(shard_ids)

    return make_arrow_udf(spark, find_shard_ids, "int")("key", "first_copy")


def _serialize_records(rows: Iterable[dict], date: str) -> Iterator[bytes]:
    """Serialize sorted entries as WARC records. A row with ``first_copy`` -1 supplies the next entry's payload."""
    payload = b""
    for row in rows:
        if row["payload"] is not None:
            payload = row["payload"]
        original = row["original"] and _row_to_capture(row["original"], 0)
        for copy in range(row["first_copy"], row["first_copy"] + (row["copies"] or 0)):
            capture = _row_to_capture(row, copy)
            if original in (None, capture):
                yield build_response_record(capture, date, payload)
            else:
                yield build_revisit_record(
                    capture, date, original, row["sha1"], row["payload_bytes"]
                )


def _row_to_capture(row: dict, copy: int) -> Capture:
    return Capture(row["page_id"], row["url"], f"{row['key']} {copy}")


def _batch_records(records: Iterable[Record]) -> Iterator[list[Record]]:
    batch, batch_bytes = [], 0
    for record in records:
        batch.append(record)
        batch_bytes += _HEADER_BYTES + len(record.payload or b"")
        if batch_bytes >= _BATCH_BYTES:
            yield batch
            batch, batch_bytes = [], 0
    if batch:
        yield batch


def _map_partitions(
    df: DataFrame, func: Callable[[Batches], Iterator[list[tuple]]], schema: str
) -> DataFrame:
    """Map partitions with a function that yields non-empty lists of tuples."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def map_to_record_batches(batches: Batches) -> Batches:
        return (
            pa.record_batch(list(map(list, zip(*rows))), arrow_schema)
            for rows in func(batches)
        )

    return map_batches(df, map_to_record_batches, schema)
