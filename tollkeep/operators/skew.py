"""Detect data skew by finding hot keys, which have too many rows for a single task.

Hot key estimates only affect how joins and windows partition their data. Every row is still processed, so an
inaccurate estimate can hurt performance but not correctness.
"""

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tollkeep.functions.sql_text import quote_identifier
from tollkeep.runtime import get_shuffle_partitions

MIN_HOT_ROWS_SETTING = "spark.tollkeep.minHotKeyRows"
DEFAULT_MIN_HOT_ROWS = 100_000
_SLICES_PER_PARTITION = 4
_SAMPLES_PER_HOT_KEY = 100


@dataclass(frozen=True)
class HotKeys:
    """The hot values of a set of key columns. Falsy if there are none.

    Attributes:
        keys: The key columns.
        slices: Maps each hot key's hash to the number of slices its rows are split into.
        total_slices: The number of slices of that size needed for the entire dataset.
    """

    keys: Sequence[str]
    slices: Mapping[int, int] = field(default_factory=dict)
    total_slices: int = 1

    def __bool__(self) -> bool:
        return bool(self.slices)

    def slice_count(self) -> Column:
        """Return the number of slices for each row's key, or 1 if the key is not hot."""
        if not self.slices:
            return F.lit(1)
        hash_sql = _key_hash_sql(self.keys)
        hot_hashes = ", ".join(f"{key_hash}L" for key_hash in self.slices)
        map_entries = ", ".join(
            f"{key_hash}L, {count}" for key_hash, count in self.slices.items()
        )
        return F.expr(
            f"IF({hash_sql} IN ({hot_hashes}), map({map_entries})[{hash_sql}], 1)"
        )

    def salt(self, spread_by: Sequence[str]) -> Column:
        """Compute each row's salt from a hash of ``spread_by``, so that it is deterministic across task retries."""
        return F.pmod(F.hash(*map(quote_identifier, spread_by)), self.slice_count())


def _key_hash_sql(keys: Sequence[str]) -> str:
    return f"xxhash64({', '.join(map(quote_identifier, keys))})"


def get_min_hot_rows(spark: SparkSession) -> int:
    """Return the minimum row count for a key to be considered hot."""
    return int(spark.conf.get(MIN_HOT_ROWS_SETTING, str(DEFAULT_MIN_HOT_ROWS)))


def find_hot_keys(df: DataFrame, keys: Sequence[str]) -> HotKeys:
    """Estimate which keys have more rows than the average shuffle partition.

    Scans the key columns once and collects at most one key count per partition, since no more keys than that can
    exceed the average. ``df`` can be any cheap DataFrame with roughly the same key distribution as the data to be
    joined or sorted.
    """
    spark = df.sparkSession
    min_hot_rows = get_min_hot_rows(spark)
    fraction = min(1.0, _SAMPLES_PER_HOT_KEY / min_hot_rows)
    counts = dict(
        df.selectExpr(f"{_key_hash_sql(keys)} AS key_hash")
        .sample(fraction, seed=0)
        .rollup("key_hash")
        .count()
        .filter(f"count >= {min_hot_rows * fraction}")
        .orderBy(F.desc("count"))
        .limit(get_shuffle_partitions(spark) + 1)
        .collect()
    )
    sample_size = counts.pop(None, 0)
    avg_partition_size = sample_size / get_shuffle_partitions(spark)
    slice_size = max(
        avg_partition_size / _SLICES_PER_PARTITION, min_hot_rows * fraction / 2
    )
    slices = {
        key_hash: math.ceil(count / slice_size)
        for key_hash, count in counts.items()
        if count > avg_partition_size
    }
    return HotKeys(tuple(keys), slices, max(1, math.ceil(sample_size / slice_size)))


def repartition_unless_skewed(df: DataFrame, hot_keys: HotKeys) -> DataFrame:
    """Repartition ``df`` by ``hot_keys.keys`` so that successive aggregations on those keys share one shuffle.

    If any key is hot, ``df`` is returned unchanged and partial aggregation reduces the data before each shuffle.
    """
    return df if hot_keys else df.repartition(*hot_keys.keys)


def count_row_occurrences(df: DataFrame, num_partitions: int) -> DataFrame:
    """Return each distinct row with its count as ``copies``. No task holds more than one partition's distinct rows.

    A plain ``groupBy`` buffers all distinct rows of an input split, however large, for map-side aggregation. Here
    only the few hot rows are aggregated before the shuffle. ``df`` is scanned up to three times and must not change
    between scans.
    """

    def count_copies(subset_df: DataFrame) -> DataFrame:
        return subset_df.groupBy(*keys).agg(F.expr("count(*) AS copies"))

    keys = [quote_identifier(name) for name in df.columns]
    if num_partitions <= 1:
        return count_copies(df)
    is_hot = find_hot_keys(df, df.columns).slice_count() > 1
    return count_copies(
        df.filter(~is_hot).repartition(num_partitions, *keys)
    ).unionByName(count_copies(df.filter(is_hot)))
