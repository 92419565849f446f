"""Parquet tables with atomic commits.

Every write goes to a new directory, and a commit file then lists the directories that make up the table. Readers
therefore never see a partial write. Nothing is overwritten.

Those directories are the table's layers. Newer layers are compacted into an older one only when they hold at least
as many rows as it does, so the compaction cost of a write is proportional to its own size. Large layers of a keyed
table are hash-bucketed by key, and a lookup reads only the buckets for the requested keys.
"""

import json
import math
from collections.abc import Callable, Collection, Mapping, Sequence
from dataclasses import asdict, dataclass, field, replace
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tollkeep.operators.deltas import union_by_name
from tollkeep.operators.joins import null_safe_join
from tollkeep.runtime import create_small_dataframe
from tollkeep.sources.files import CommitLog, HadoopPath, UniqueDirectory

COMMIT_FOLDER = "commits"
DELETED = "_deleted"
MIN_LAYERS_PER_MERGE = 4
MIN_BUCKETED_ROWS = 1 << 16

_DATA_FOLDER = "data"
_BUCKET = "key_bucket"


class _Layer(NamedTuple):
    """A data directory. If it has multiple buckets, each non-empty bucket is a subdirectory."""

    folder: str
    rows: int
    buckets: int = 1


@dataclass(frozen=True)
class _Version:
    """Commit metadata: the table's layers from oldest to newest, and the location and schema of the commit's input."""

    schema: dict
    keys: list[str]
    layers: list[_Layer] = field(default_factory=list)
    progress: dict[str, int] = field(default_factory=dict)
    written: str | None = None
    written_schema: dict | None = None

    @property
    def folders(self) -> set[str]:
        return {self.written, *(layer.folder for layer in self.layers)} - {None}


class StoredTable:
    """A single-writer table that supports replace, append and upsert by key.

    Args:
        spark: The Spark session.
        path: The table's root directory.
        schema: The schema of a table that has not been written yet. Defaults to the schema of the first write.
        keys: The primary key columns, required only for upserts. Key comparison is null-safe.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str | None = None,
        keys: Sequence[str] = (),
    ):
        self.spark = spark
        self.path = path
        self.keys = list(keys)
        self._declared_schema = StructType.fromDDL(schema) if schema else None
        self._log = CommitLog(spark, f"{path}/{COMMIT_FOLDER}")
        self._data = HadoopPath(spark, f"{path}/{_DATA_FOLDER}")
        self._own_folders: dict[str, UniqueDirectory] = {}

    @property
    def version_count(self) -> int:
        """The number of writes committed so far."""
        return len(self._log)

    def progress(self, upstream: str) -> int:
        """Return the last committed offset for ``upstream``, or 0 if there is none."""
        count = self.version_count
        return self._version(count - 1).progress.get(upstream, 0) if count else 0

    def read(self) -> DataFrame:
        """Read the current snapshot. Later writes do not affect the returned DataFrame."""
        return self._rows(self._latest(self.version_count))

    def rows_for(self, lookup_df: DataFrame, *, exact: bool = True) -> DataFrame:
        """Read the rows whose keys appear in ``lookup_df``, pruning buckets that cannot contain them.

        Callers that filter out other keys themselves can pass ``exact=False``. The whole table is then returned when
        filtering would cost more than it saves, which avoids a join and another pass over ``lookup_df``.
        """
        version = self._latest(self.version_count)
        if not version.layers:
            return self._rows(version)
        table_schema = StructType.fromJson(version.schema)
        keys_df = lookup_df.select(
            *(F.col(key).cast(table_schema[key].dataType) for key in self.keys)
        )
        max_buckets = max(layer.buckets for layer in version.layers)
        bucket_counts_df = keys_df.groupBy(
            _compute_bucket_id(self.keys, max_buckets)
        ).count()
        keys_per_bucket = dict(bucket_counts_df.collect()) if max_buckets > 1 else None
        candidates_df = self._stack(version.layers, version.schema, keys_per_bucket)
        if exact or _should_filter_by_keys(version.layers, keys_per_bucket):
            candidates_df = null_safe_join(
                candidates_df, keys_df.distinct(), self.keys, "semi"
            )
        return _drop_tombstones(
            _deduplicate_layers(candidates_df, self.keys, len(version.layers))
        )

    def changes(self, since: int) -> DataFrame:
        """Read the input rows of every write from version ``since`` onward, including any extra columns."""
        count = self.version_count
        if since >= count:
            return self._scan([], self._latest(count).schema)
        return union_by_name(
            self._scan(
                [version.written] if version.written else [], version.written_schema
            )
            for version in map(self._version, range(since, count))
        )

    def replace(
        self,
        df: DataFrame,
        *,
        partition_by: Sequence[str] = (),
        check: Callable[[DataFrame], None] | None = None,
    ) -> DataFrame:
        """Replace the table with ``df`` and return the written rows. ``check`` can raise to abort the commit."""
        number = self.version_count
        version = self._with_rows(
            _Version(df.schema.jsonValue(), self.keys), df, partition_by
        )
        written_df = self._rows(version)
        if check:
            check(written_df)
        self._commit(number, version, {})
        return written_df

    def append(self, df: DataFrame, progress: Mapping[str, int] | None = None) -> None:
        """Append ``df`` and record ``progress`` in the same commit. Empty input leaves no data files."""
        number = self.version_count
        self._commit(
            number,
            self._with_rows(self._latest(number, df.drop(DELETED).schema), df),
            progress or {},
        )

    def upsert(self, df: DataFrame, progress: Mapping[str, int] | None = None) -> None:
        """Upsert one row per key and record ``progress`` in the same commit.

        A row whose optional ``_deleted`` column is true is a tombstone that deletes its key. Only ``df`` is
        written; it is merged with the existing rows on read.
        """
        if not self.keys:
            raise ValueError(f"The table at {self.path} was opened without keys")
        self.append(df, progress)

    def increment(self, deltas_df: DataFrame, progress: Mapping[str, int]) -> None:
        """Add ``deltas_df`` to a table of counters. Missing keys start at zero.

        This is not idempotent, so callers use ``progress`` to track which deltas they have already applied.
        """
        current_df = self.rows_for(deltas_df, exact=False)
        sum_exprs = (
            F.expr(f"CAST(coalesce(sum({name}), 0) AS {sql_type}) AS {name}")
            for name, sql_type in current_df.dtypes
            if name not in self.keys
        )
        union_df = current_df.selectExpr("*", "false AS _added").unionByName(
            deltas_df.selectExpr("*", "true AS _added")
        )
        totals_df = union_df.groupBy(*self.keys).agg(
            *sum_exprs, F.expr("any(_added) AS _added")
        )
        self.upsert(totals_df.filter("_added").drop("_added"), progress)

    def expire(self, keep_versions: int = 1) -> None:
        """Delete directories written by this instance that the latest ``keep_versions`` versions do not reference.

        This invalidates DataFrames and :meth:`changes` for older versions. Data written by earlier runs is never
        deleted; use :meth:`superseded_folders` to list it.
        """
        for name in self._own_folders.keys() - self._needed(keep_versions):
            self._own_folders.pop(name).remove()

    def superseded_folders(self, keep_versions: int = 1) -> list[str]:
        """List data directories from any run that the latest ``keep_versions`` versions do not reference."""
        return [
            self._data.child(name)
            for name in sorted(set(self._data.names()) - self._needed(keep_versions))
        ]

    def _needed(self, keep_versions: int) -> set[str]:
        if keep_versions < 1:
            raise ValueError("The newest version must be kept")
        return {
            name
            for number in range(self.version_count)[-keep_versions:]
            for name in self._version(number).folders
        }

    def _version(self, number: int) -> _Version:
        fields = json.loads(self._log.read(number))
        return _Version(
            **fields | {"layers": [_Layer(*layer) for layer in fields["layers"]]}
        )

    def _latest(
        self, count: int, fallback_schema: StructType | None = None
    ) -> _Version:
        if count:
            return self._version(count - 1)
        schema = self._declared_schema or fallback_schema
        if schema is None:
            raise FileNotFoundError(f"No table has been written at {self.path}")
        return _Version(schema.jsonValue(), self.keys)

    def _commit(
        self, number: int, version: _Version, progress: Mapping[str, int]
    ) -> None:
        self._log.write(
            number,
            json.dumps(
                asdict(replace(version, progress={**version.progress, **progress}))
            ),
        )

    def _with_rows(
        self, version: _Version, df: DataFrame, partition_by: Sequence[str] = ()
    ) -> _Version:
        """Write ``df`` as the newest layer, compact layers if needed, and return the uncommitted version."""
        version = replace(
            version,
            keys=version.keys or self.keys,
            written=None,
            written_schema=df.schema.jsonValue(),
        )
        if not (new_layers := self._write(df, partition_by)):
            return version
        layers = [*version.layers, *new_layers]
        start = _find_compaction_start(layers)
        buckets = (
            _bucket_count(sum(layer.rows for layer in layers[start:]))
            if version.keys
            else 1
        )
        if start < len(layers) - 1 or buckets > 1:
            layers[start:] = self._merge(
                replace(version, layers=layers[start:]), buckets, is_base=start == 0
            )
        return replace(version, layers=layers, written=new_layers[0].folder)

    def _merge(self, version: _Version, buckets: int, is_base: bool) -> list[_Layer]:
        """Compact the given layers into one. Tombstones are retained as long as older layers exist."""
        if is_base or not version.keys:
            df = self._rows(version)
        else:
            df = _deduplicate_layers(
                self._stack(version.layers, version.schema),
                version.keys,
                len(version.layers),
            )
        if buckets == 1:
            return self._write(df)
        bucketed_df = df.withColumn(
            _BUCKET, _compute_bucket_id(version.keys, buckets)
        ).repartition(_BUCKET)
        return [
            layer._replace(buckets=buckets)
            for layer in self._write(bucketed_df, [_BUCKET])
        ]

    def _write(self, df: DataFrame, partition_by: Sequence[str] = ()) -> list[_Layer]:
        """Write ``df`` to a new directory and return its layer in a list, which is empty if there were no rows."""
        output_dir = UniqueDirectory(self.spark, self._data.path)
        metrics = Observation()
        observed_df = df.observe(metrics, F.expr("count(*) AS rows"))
        observed_df.write.parquet(
            output_dir.path, partitionBy=list(partition_by) or None
        )
        if not metrics.get["rows"]:
            output_dir.remove()
            return []
        self._own_folders[output_dir.name] = output_dir
        return [_Layer(output_dir.name, metrics.get["rows"])]

    def _scan(self, data_dirs: Sequence[str], schema: dict) -> DataFrame:
        read_schema = StructType.fromJson(schema)
        if not data_dirs:
            return create_small_dataframe(self.spark, [], read_schema)
        df = self.spark.read.schema(read_schema).parquet(
            *map(self._data.child, data_dirs)
        )
        return df if _BUCKET in read_schema.names else df.drop(_BUCKET)

    def _rows(self, version: _Version) -> DataFrame:
        data_dirs = [layer.folder for layer in version.layers]
        if not version.keys or not data_dirs:
            return self._scan(data_dirs, version.schema)
        base_df = _drop_tombstones(
            self._stack(version.layers[:1], version.schema).drop("_layer")
        )
        if len(data_dirs) == 1:
            return base_df
        upserts_df = self._stack(version.layers[1:], version.schema)
        latest_df = _drop_tombstones(
            _deduplicate_layers(upserts_df, version.keys, len(data_dirs) - 1)
        )
        return null_safe_join(base_df, upserts_df, version.keys, "anti").unionByName(
            latest_df
        )

    def _stack(
        self,
        layers: Sequence[_Layer],
        schema: dict,
        bucket_ids: Collection[int] | None = None,
    ) -> DataFrame:
        """Union layers with their ``_layer`` index and ``_deleted`` flag, pruned to ``bucket_ids`` if given."""
        read_schema = StructType.fromJson(schema).add(DELETED, "boolean").jsonValue()
        return union_by_name(
            self._scan(self._parts(layer, bucket_ids), read_schema).selectExpr(
                "*", f"{index} AS _layer"
            )
            for index, layer in enumerate(layers)
        )

    def _parts(self, layer: _Layer, bucket_ids: Collection[int] | None) -> list[str]:
        """Return the layer's directories to scan for ``bucket_ids``.

        Bucket counts are powers of two, so each bucket maps to exactly one bucket of a layer with fewer buckets.
        """
        if (
            bucket_ids is None
            or len(layer_buckets := {bucket % layer.buckets for bucket in bucket_ids})
            == layer.buckets
        ):
            return [layer.folder]
        existing = set(HadoopPath(self.spark, self._data.child(layer.folder)).names())
        return [
            f"{layer.folder}/{name}"
            for name in sorted(
                existing & {f"{_BUCKET}={bucket}" for bucket in layer_buckets}
            )
        ]


def _find_compaction_start(layers: Sequence[_Layer]) -> int:
    """Return the index of the oldest layer eligible for compaction, or of the newest layer if none is.

    A layer is eligible when enough newer layers exist and together hold at least as many rows as it does.
    """
    candidates = range(len(layers) - MIN_LAYERS_PER_MERGE + 1)
    eligible = (
        i
        for i in candidates
        if sum(layer.rows for layer in layers[i + 1 :]) >= layers[i].rows
    )
    return next(eligible, len(layers) - 1)


def _bucket_count(row_count: int) -> int:
    """Scale the bucket count with the square root of ``row_count``: a billion rows get 1,024 buckets of a million."""
    return (
        1
        if row_count < MIN_BUCKETED_ROWS
        else 1 << (math.isqrt(row_count).bit_length() - 5)
    )


def _compute_bucket_id(keys: Sequence[str], buckets: int) -> Column:
    return F.pmod(F.xxhash64(*keys), F.lit(buckets))


def _should_filter_by_keys(
    layers: Sequence[_Layer], keys_per_bucket: Mapping[int, int] | None
) -> bool:
    """Return whether a semi join on the lookup keys is worth its cost.

    It is when the table is large and the lookup excludes a whole bucket or more than half of the rows.
    """
    total_rows = sum(layer.rows for layer in layers)
    if keys_per_bucket is None:
        return total_rows >= MIN_BUCKETED_ROWS
    prunes_buckets = len(keys_per_bucket) < max(layer.buckets for layer in layers)
    return prunes_buckets or total_rows > 2 * sum(keys_per_bucket.values())


def _deduplicate_layers(
    layers: DataFrame, keys: Sequence[str], layer_count: int
) -> DataFrame:
    if layer_count == 1:
        return layers.drop("_layer")
    return (
        layers.groupBy(*keys)
        .agg(F.expr("max_by(struct(* EXCEPT (_layer)), _layer) AS _row"))
        .select("_row.*")
    )


def _drop_tombstones(df: DataFrame) -> DataFrame:
    return df.filter(f"{DELETED} IS NOT TRUE").drop(DELETED)
