"""Helpers for running NumPy and Arrow code inside Spark tasks."""

import io
import zipfile
from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tollkeep.runtime import get_shared_dir
from tollkeep.sources.files import ScratchDirectory

Batches = Iterator[pa.RecordBatch]

SLICE_BYTES = 1 << 19
BATCH_BYTES_CONF_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"
DEFAULT_BATCH_BYTES = 2 << 20

_shipped_app_ids: set[str] = set()


def _ship_package(spark: SparkSession) -> None:
    """Make this package importable on the executors, once per application."""
    sc = spark.sparkContext
    if sc.applicationId in _shipped_app_ids:
        return
    package_dir = Path(__file__).parents[1]
    if package_dir.is_dir():
        zip_buffer = io.BytesIO()
        with zipfile.ZipFile(zip_buffer, "w") as archive:
            for module in package_dir.rglob("*.py"):
                archive.writestr(
                    str(module.relative_to(package_dir.parent)), module.read_bytes()
                )
        scratch_dir = ScratchDirectory(spark, f"{get_shared_dir(spark)}/tollkeep")
        scratch_dir.create_bytes(
            zip_name := f"tollkeep-{scratch_dir.name}.zip", zip_buffer.getvalue()
        )
        sc.addPyFile(scratch_dir.child(zip_name))
    _shipped_app_ids.add(sc.applicationId)


def _prepare_session(spark: SparkSession) -> None:
    """Ship the package and, unless already configured, cap the Arrow batch size to keep batches of long texts small."""
    _ship_package(spark)
    if spark.conf.get(BATCH_BYTES_CONF_KEY, None) is None:
        spark.conf.set(BATCH_BYTES_CONF_KEY, DEFAULT_BATCH_BYTES)


@contextmanager
def _release_memory_on_exit() -> Iterator[None]:
    """Make Arrow share NumPy's allocator and release unused memory on exit, since workers are reused across tasks."""
    pa.set_memory_pool(pa.system_memory_pool())
    try:
        yield
    finally:
        pa.system_memory_pool().release_unused()


def map_batches(
    df: DataFrame, func: Callable[[Batches], Batches], schema: str
) -> DataFrame:
    """Stream each partition through ``func`` as Arrow batches."""

    def process_partition(batches: Batches) -> Batches:
        with _release_memory_on_exit():
            yield from func(batches)

    _prepare_session(df.sparkSession)
    return df.mapInArrow(process_partition, schema)


def make_arrow_udf(
    spark: SparkSession, func: Callable[..., pa.Array], return_type: str
) -> Callable[..., Column]:
    """Wrap ``func`` as an Arrow UDF, marked nondeterministic so the optimizer does not duplicate it into filters."""
    _prepare_session(spark)
    return F.arrow_udf(func, return_type).asNondeterministic()


def _slice_bounds(texts: pa.Array, max_bytes: int) -> Iterator[tuple[int, int]]:
    end_offsets = np.cumsum(pc.binary_length(texts).to_numpy(), dtype=np.int64)
    start = 0
    while start < len(texts):
        limit = max_bytes + (end_offsets[start - 1] if start else 0)
        stop = max(start + 1, int(np.searchsorted(end_offsets, limit, side="right")))
        yield start, stop - start
        start = stop


def iter_text_chunks(
    texts: pa.Array, max_bytes: int = SLICE_BYTES
) -> Iterator[pa.Array]:
    """Yield chunks of up to ``max_bytes`` without splitting any text. An oversized text gets its own chunk."""
    return (texts.slice(*bounds) for bounds in _slice_bounds(texts, max_bytes))


def rebatch_by_bytes(
    batches: Iterable[pa.RecordBatch], max_bytes: int = SLICE_BYTES
) -> Batches:
    """Split or merge batches so each holds up to ``max_bytes`` of ``text``. An oversized row gets its own batch."""
    pending, pending_bytes = [], 0
    for batch in batches:
        for chunk in (
            batch.slice(*bounds) for bounds in _slice_bounds(batch["text"], max_bytes)
        ):
            if pending and pending_bytes + chunk["text"].nbytes > max_bytes:
                merged = pa.concat_batches(pending)
                pending = []
                pending_bytes = 0
                yield merged
            pending.append(chunk)
            pending_bytes += chunk["text"].nbytes
    if pending:
        yield pa.concat_batches(pending)


def make_list_array(offsets: np.ndarray, values: np.ndarray | pa.Array) -> pa.ListArray:
    """Build a list array whose element ``i`` is ``values[offsets[i]:offsets[i + 1]]``."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def lengths_to_offsets(lengths: np.ndarray | list[int]) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the end offset of the last segment."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def offsets_to_segment_ids(offsets: np.ndarray) -> np.ndarray:
    """Return the segment index of each element."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def segment_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum each segment of ``values`` in double precision. Empty segments sum to 0."""
    sums = np.zeros(len(offsets) - 1)
    non_empty = np.flatnonzero(np.diff(offsets))
    sums[non_empty] = np.add.reduceat(values, offsets[non_empty], dtype=np.float64)
    return sums
