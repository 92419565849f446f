"""Approximate nearest neighbour search using a hierarchical k-means tree, with calibrated recall.

The tree is fitted on a bounded sample, and every row is then assigned to a leaf. A search first uses a sample of
its queries to estimate how many leaves must be probed to reach the target recall. Each query then traverses the
tree in best-bin-first order and is compared only with rows in the probed leaves. To bound task size under skew,
large leaves are split into several blocks, and blocks probed by many queries are replicated.
"""

import math
from collections import defaultdict
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tollkeep.llm.frames import bounded_sample, long_id
from tollkeep.llm.kmeans_tree import KMeansTree
from tollkeep.llm.nearest import CANDIDATE_SCHEMA, TopKNeighbours
from tollkeep.llm.tasks import Batches, map_batches
from tollkeep.runtime import create_small_dataframe, materialize, get_shuffle_partitions

NEIGHBOUR_SCHEMA = "query_id long, rank int, vec_id long, score double"

_VALUES_PER_TASK = 1 << 21
_MIN_BLOCK_ROWS = 256
_WIDENING = 1.2

_Layout = dict[int, tuple[int, range]]


class Calibration(NamedTuple):
    """The number of leaves to probe per query, and the resulting recall on the sampled queries."""

    leaf_visits: int
    recall: float


def nearest_neighbours(
    vectors_df: DataFrame, queries_df: DataFrame, k: int = 10, recall: float = 0.96
) -> DataFrame:
    """Find each query's ``k`` nearest rows by Euclidean distance. Both inputs need ``vec_id`` and ``embedding``.

    Returns ``query_id``, a 1-based ``rank``, ``vec_id`` and ``score``, the exact distance in double precision. Ties
    are broken by the smaller id. Rows with the query's own id are excluded, and duplicate rows count as separate
    candidates. Queries are deduplicated by id, keeping the lexicographically smallest vector. A row is dropped if
    its id is null, or its vector is null, empty, zero, contains a null or non-finite value, or does not have the
    most common dimension. Empty inputs return no rows. Other columns are ignored.
    """
    index = VectorIndex.build(vectors_df)
    return (
        index.search(queries_df, k, recall)
        if index
        else create_small_dataframe(vectors_df.sparkSession, [], NEIGHBOUR_SCHEMA)
    )


@dataclass(frozen=True)
class VectorIndex:
    """A reusable index: a k-means tree and the materialized rows, each with its ``leaf`` and a unique ``number``."""

    tree: Broadcast
    rows: DataFrame
    dimension: int

    @classmethod
    def build(
        cls,
        vectors_df: DataFrame,
        *,
        branching: int = 16,
        leaf_rows: int = 64,
        sample_values: int = 1 << 22,
    ) -> "VectorIndex | None":
        """Index all valid rows, or return None if there are none.

        The tree is fitted on a sample of at most ``sample_values`` values (65,536 vectors of dimension 64 by
        default), with up to ``leaf_rows`` sampled vectors per leaf.
        """
        valid_df = _filter_valid_vectors(vectors_df)
        length_counts_df = valid_df.groupBy(F.size("embedding").alias("length")).count()
        most_common = length_counts_df.orderBy(F.desc("count"), "length").first()
        if most_common is None:
            return None
        valid_df = valid_df.filter(F.size("embedding") == most_common.length)
        sample_df = bounded_sample(
            valid_df,
            max(leaf_rows, sample_values // most_common.length),
            "vec_id",
            "embedding",
        )
        vectors = _to_embedding_matrix(
            sample_df.toArrow() or valid_df.limit(1).toArrow()
        )
        tree = vectors_df.sparkSession.sparkContext.broadcast(
            KMeansTree.fit(vectors, branching, leaf_rows)
        )

        def assign_leaves(batches: Batches) -> Batches:
            for batch in batches:
                yield batch.append_column(
                    "leaf", pa.array(tree.value.leaves_of(_to_embedding_matrix(batch)))
                )

        assigned_df = map_batches(
            valid_df, assign_leaves, "vec_id long, embedding array<double>, leaf int"
        )
        indexed_df = assigned_df.withColumns(
            {
                "embedding": _downcast_embedding(vectors_df),
                "number": F.monotonically_increasing_id(),
            }
        )
        return cls(tree, materialize(indexed_df), most_common.length)

    def search(
        self, queries_df: DataFrame, k: int = 10, recall: float = 0.96
    ) -> DataFrame:
        """Find the ``k`` nearest rows for each query. See :func:`nearest_neighbours` for details."""
        prepared_df = self._prepared(queries_df)
        layout = self._layout()
        probes_df = materialize(
            self._probes(
                prepared_df,
                self._calibrate(prepared_df, k, recall).leaf_visits,
                layout,
                k,
            )
        )
        return _select_top_k(self._meet(probes_df, layout, k), k).select(
            "query_id", "rank", "vec_id", "score"
        )

    def calibrate(
        self, queries_df: DataFrame, k: int = 10, recall: float = 0.96
    ) -> Calibration:
        """Return the number of leaves a search would probe per query, and the measured recall."""
        return self._calibrate(self._prepared(queries_df), k, recall)

    @property
    def _rows_per_task(self) -> int:
        return max(_MIN_BLOCK_ROWS, _VALUES_PER_TASK // self.dimension)

    def _prepared(self, queries_df: DataFrame) -> DataFrame:
        valid_df = _filter_valid_vectors(queries_df).filter(
            F.size("embedding") == self.dimension
        )
        return materialize(
            valid_df.groupBy("vec_id").agg(F.min("embedding").alias("embedding"))
        )

    def _calibrate(
        self, queries_df: DataFrame, k: int, recall: float, sample_size: int = 256
    ) -> Calibration:
        """Increase the number of probed leaves until ``recall`` is reached on at most ``sample_size`` queries."""
        if k < 1 or not 0 < recall <= 1:
            raise ValueError("k must be positive, and recall above 0 and at most 1")
        sample = bounded_sample(queries_df, sample_size, "vec_id").toArrow()
        if not sample:
            return Calibration(1, 1.0)
        ids = sample["vec_id"].to_numpy()
        vectors = _to_embedding_matrix(sample)

        def brute_force_search(batches: Batches) -> Batches:
            top_k = TopKNeighbours(ids, vectors, k)
            for batch in batches:
                top_k.offer(
                    np.arange(len(ids)),
                    batch["vec_id"].to_numpy(),
                    _to_embedding_matrix(batch),
                    batch["leaf"].to_numpy(),
                )
            yield top_k.to_batch()

        ground_truth_leaves = defaultdict(list)
        for neighbour in _select_top_k(
            map_batches(self.rows, brute_force_search, CANDIDATE_SCHEMA), k
        ).collect():
            ground_truth_leaves[neighbour.query_id].append(neighbour.leaf)
        neighbour_leaf_ranks = []
        for query_id, vector in zip(ids.tolist(), vectors):
            rank_by_leaf = {
                leaf: rank
                for rank, leaf in enumerate(self.tree.value.best_bins(vector), 1)
            }
            neighbour_leaf_ranks.extend(
                rank_by_leaf[leaf] for leaf in ground_truth_leaves[query_id]
            )

        leaf_visits = 1
        required_visits = np.array(neighbour_leaf_ranks or [1])
        while (
            measured_recall := float(np.mean(required_visits <= leaf_visits))
        ) < recall:
            leaf_visits = math.ceil(leaf_visits * _WIDENING)
        return Calibration(
            min(leaf_visits, self.tree.value.leaf_count), measured_recall
        )

    def _layout(self) -> _Layout:
        """Map each leaf to its row count and block range. Small leaves share a block; large ones span several."""
        leaf_sizes = sorted(self.rows.groupBy("leaf").count().collect())
        rows_per_partition = sum(
            size for _, size in leaf_sizes
        ) // get_shuffle_partitions(self.rows.sparkSession)
        block_size = min(max(rows_per_partition, _MIN_BLOCK_ROWS), self._rows_per_task)
        layout, block, rows_in_block = {}, 0, 0
        for leaf, size in leaf_sizes:
            if rows_in_block and rows_in_block + size > block_size:
                block = block + math.ceil(rows_in_block / block_size)
                rows_in_block = 0
            layout[leaf] = (size, range(block, block + math.ceil(size / block_size)))
            rows_in_block += size
        return layout

    def _probes(
        self, queries_df: DataFrame, leaf_visits: int, layout: _Layout, k: int
    ) -> DataFrame:
        """List the leaves to probe per query and block, exceeding ``leaf_visits`` if needed to cover over ``k`` rows."""
        tree = self.tree

        def generate_probes(batches: Batches) -> Batches:
            for batch in batches:
                for row_idx, query in enumerate(_to_embedding_matrix(batch)):
                    leaves_by_block = defaultdict(list)
                    num_candidates = 0
                    for rank, leaf in enumerate(tree.value.best_bins(query)):
                        if rank >= leaf_visits and num_candidates > k:
                            break
                        size, blocks = layout.get(leaf, (0, ()))
                        num_candidates += size
                        for block in blocks:
                            leaves_by_block[block].append(leaf)
                    replicated = batch.take(np.full(len(leaves_by_block), row_idx))
                    probes = replicated.append_column(
                        "block", pa.array(list(leaves_by_block), pa.int32())
                    )
                    yield probes.append_column(
                        "leaves",
                        pa.array(list(leaves_by_block.values()), pa.list_(pa.int32())),
                    )

        return map_batches(
            queries_df,
            generate_probes,
            "vec_id long, embedding array<double>, block int, leaves array<int>",
        )

    def _meet(self, probes_df: DataFrame, layout: _Layout, k: int) -> DataFrame:
        """Cogroup rows and queries by block and search each group, salting with ``wave`` to bound task size."""
        spark = probes_df.sparkSession
        leaf_blocks = [
            (leaf, blocks.start, len(blocks)) for leaf, (_, blocks) in layout.items()
        ]
        # Safe to broadcast: there are fewer leaves than sampled rows.
        leaf_blocks_df = F.broadcast(
            create_small_dataframe(
                spark, leaf_blocks, "leaf int, first_block int, blocks int"
            )
        )
        assigned_df = self.rows.join(leaf_blocks_df, "leaf").withColumn(
            "block", F.expr("first_block + pmod(hash(number), blocks)")
        )
        salt_counts_df = materialize(
            probes_df.groupBy("block").agg(
                F.ceil(F.count("*") / self._rows_per_task).alias("waves")
            )
        )
        replicated_df = assigned_df.join(salt_counts_df, "block").selectExpr(
            "block",
            "explode(sequence(0L, waves - 1)) AS wave",
            "vec_id",
            "embedding",
            "leaf",
        )
        salted_probes_df = probes_df.join(salt_counts_df, "block").selectExpr(
            "block",
            "pmod(xxhash64(vec_id), waves) AS wave",
            "vec_id",
            "embedding",
            "leaves",
        )
        cogrouped = replicated_df.groupBy("block", "wave").cogroup(
            salted_probes_df.groupBy("block", "wave")
        )
        return cogrouped.applyInArrow(
            lambda rows, probes: _search_block(rows, probes, k), CANDIDATE_SCHEMA
        )


def _search_block(rows: pa.Table, probes: pa.Table, k: int) -> pa.Table:
    top_k = TopKNeighbours(probes["vec_id"].to_numpy(), _to_embedding_matrix(probes), k)
    if rows and probes:
        ids = rows["vec_id"].to_numpy()
        vectors = _to_embedding_matrix(rows)
        leaves = rows["leaf"].to_numpy()
        leaf_lists = probes["leaves"].combine_chunks()
        query_indices = pc.list_parent_indices(leaf_lists).to_numpy()
        probed_leaves = leaf_lists.flatten().to_numpy()
        for leaf in np.intersect1d(leaves, probed_leaves):
            in_leaf = leaves == leaf
            top_k.offer(
                query_indices[probed_leaves == leaf],
                ids[in_leaf],
                vectors[in_leaf],
                leaves[in_leaf],
            )
    return pa.Table.from_batches([top_k.to_batch()])


def _filter_valid_vectors(df: DataFrame) -> DataFrame:
    """Keep rows with a non-null id and a finite, non-zero vector. Relies on Spark ordering NaN above all numbers."""
    typed_df = df.select(
        long_id("vec_id"), F.col("embedding").cast("array<double>").alias("embedding")
    )
    max_abs = F.greatest(F.array_max("embedding"), -F.array_min("embedding"))
    has_no_nulls = F.size(F.array_compact("embedding")) == F.size("embedding")
    return typed_df.filter(
        F.col("vec_id").isNotNull()
        & has_no_nulls
        & (max_abs > 0)
        & (max_abs < math.inf)
    )


def _downcast_embedding(source_df: DataFrame) -> Column:
    """Cast ``embedding`` back to single precision if the source used it, halving storage and shuffle size."""
    is_single_precision = source_df.select("embedding").dtypes[0][1] == "array<float>"
    return F.col("embedding").cast(
        "array<float>" if is_single_precision else "array<double>"
    )


def _to_embedding_matrix(rows: pa.Table | pa.RecordBatch) -> np.ndarray:
    values = (
        pc.list_flatten(rows["embedding"]).to_numpy().astype(np.float64, copy=False)
    )
    return values.reshape(len(rows), -1 if rows else 0)


def _select_top_k(candidates_df: DataFrame, k: int) -> DataFrame:
    rank_window = Window.partitionBy("query_id").orderBy("score", "vec_id")
    return candidates_df.withColumn("rank", F.row_number().over(rank_window)).filter(
        F.col("rank") <= k
    )
