"""Connected components by randomized contraction.

The algorithm follows Bögeholz, Brand and Todor, "In-database connected component analysis" (ICDE 2020).
Each pass rehashes the vertices with a new seed and merges every vertex into a nearby one with a low hash. The
graph shrinks by a constant factor per pass in expectation, even for long paths, so the number of passes is
logarithmic and the total work is linear in the number of edges.
"""

from itertools import pairwise
from typing import NamedTuple

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from tollkeep.operators.joins import salted_join
from tollkeep.operators.skew import HotKeys, find_hot_keys, get_min_hot_rows
from tollkeep.runtime import materialize


class _ContractionPass(NamedTuple):
    merges: DataFrame
    graph: DataFrame
    edge_count: int


def connected_components(edges: DataFrame) -> DataFrame:
    """Find the connected components of an undirected graph, given as an edge list with two columns of the same type.

    Returns ``vertex`` and ``component`` for every vertex connected to another. The component label is one of its
    vertices and is deterministic across runs.
    """
    min_hot_rows = get_min_hot_rows(edges.sparkSession)
    graph = edges.toDF("vertex", "neighbour")
    labels = graph.selectExpr("vertex", "vertex AS component").limit(0)
    passes = [_checkpoint_pass(labels.toDF("vertex", "target"), graph)]
    while (last := passes[-1]).edge_count:
        hot_vertices = (
            find_hot_keys(_symmetrize_edges(last.graph), ["vertex"])
            if last.edge_count >= min_hot_rows
            else HotKeys(["vertex"])
        )
        merges = _choose_merges(last.graph, hot_vertices, seed=len(passes))
        passes.append(
            _checkpoint_pass(merges, _contract_graph(last.graph, merges, hot_vertices))
        )

    for prev, current in reversed(list(pairwise(passes))):
        hot_keys = (
            find_hot_keys(current.merges, ["target"])
            if prev.edge_count >= min_hot_rows
            else HotKeys(["target"])
        )
        joined_df = salted_join(
            current.merges,
            labels.withColumnRenamed("vertex", "target"),
            hot_keys,
            ["vertex"],
            "left",
        )
        labels = joined_df.selectExpr(
            "vertex", "coalesce(component, target) AS component"
        )
    return labels


def _checkpoint_pass(merges: DataFrame, graph: DataFrame) -> _ContractionPass:
    """Materialize a pass's merges and the remaining graph, dropping self-loops and duplicate edges."""
    remaining_edges = (
        graph.filter("vertex <> neighbour")
        .selectExpr(
            "least(vertex, neighbour) AS vertex",
            "greatest(vertex, neighbour) AS other",
            "true AS is_edge",
        )
        .distinct()
    )
    stats = Observation()
    combined_df = remaining_edges.union(merges.selectExpr("vertex", "target", "false"))
    materialized_df = materialize(
        combined_df.observe(stats, F.expr("count_if(is_edge) AS edges"))
    )
    return _ContractionPass(
        merges=materialized_df.filter("NOT is_edge").selectExpr(
            "vertex", "other AS target"
        ),
        graph=materialized_df.filter("is_edge").selectExpr(
            "vertex", "other AS neighbour"
        ),
        edge_count=stats.get["edges"],
    )


def _symmetrize_edges(graph: DataFrame) -> DataFrame:
    return graph.selectExpr(
        "stack(2, vertex, neighbour, neighbour, vertex) AS (vertex, neighbour)"
    )


def _choose_merges(graph: DataFrame, hot_vertices: HotKeys, seed: int) -> DataFrame:
    """Assign each vertex a merge ``target`` by hopping twice to the lowest-hash vertex in the closed neighbourhood."""

    def build_rank_sql(column: str) -> str:
        return f"struct(xxhash64('pass {seed}', {column}) AS hash, {column} AS id)"

    target = F.expr(
        f"min(least({build_rank_sql('vertex')}, {build_rank_sql('neighbour')})).id AS target"
    )
    first_hops = _symmetrize_edges(graph).groupBy("vertex").agg(target)
    second_hops = first_hops.selectExpr("vertex AS target", "target AS second_target")
    joined_df = salted_join(
        first_hops, second_hops, HotKeys(["target"], hot_vertices.slices), ["vertex"]
    )
    return joined_df.selectExpr("vertex", "second_target AS target")


def _contract_graph(
    graph: DataFrame, merges: DataFrame, hot_vertices: HotKeys
) -> DataFrame:
    """Replace both endpoints of every edge with their merge targets, using one join per endpoint."""
    relabeled_df = salted_join(graph, merges, hot_vertices, ["neighbour"]).selectExpr(
        "neighbour AS vertex", "vertex AS origin", "target AS neighbour"
    )
    return salted_join(relabeled_df, merges, hot_vertices, ["origin"]).selectExpr(
        "target AS vertex", "neighbour"
    )
