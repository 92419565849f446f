"""Tests comparing the generic operators with brute-force Python implementations."""

import random
import statistics
from collections import Counter, defaultdict
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tests.support import assert_same_rows, make_df
from tollkeep.operators import ordered
from tollkeep.operators.aggregates import group_count, group_mean
from tollkeep.operators.components import connected_components
from tollkeep.operators.joins import null_safe_join, salted_join
from tollkeep.operators.skew import (
    MIN_HOT_ROWS_SETTING,
    HotKeys,
    count_row_occurrences,
    find_hot_keys,
)
from tollkeep.operators.versions import get_latest_per_key
from tollkeep.runtime import create_small_dataframe, override_spark_conf

ROW_VERSION_COLUMNS = {
    "id": "string",
    "value": "string",
    **dict.fromkeys(["created_at", "updated_at", "batch_ts"], "timestamp_ntz"),
}


def make_row_version(key, value, updated_at, batch_ts="2024-06-01", created_at=None):
    return {
        "id": key,
        "value": value,
        "created_at": created_at,
        "updated_at": updated_at,
        "batch_ts": batch_ts,
    }


@pytest.fixture
def images(spark):
    return make_df(
        spark,
        ROW_VERSION_COLUMNS,
        make_row_version("late arrival", "newer", "2024-02-01 00:00:00.000001"),
        make_row_version("late arrival", "older", "2024-02-01", batch_ts="2024-07-01"),
        make_row_version("undated", "dated", "2024-02-01"),
        make_row_version("undated", "as inserted", None, created_at="2024-01-01"),
        make_row_version("two batches", "z first", "2024-02-01"),
        make_row_version(
            "two batches", "a second", "2024-02-01", batch_ts="2024-07-01"
        ),
        make_row_version(None, None, "2024-02-01"),
        make_row_version(None, "greater", "2024-02-01"),
    )


@pytest.mark.parametrize(
    ("nulls_win", "undated"), [(True, "as inserted"), (False, "dated")]
)
def test_selects_latest_row_per_key(images, nulls_win, undated):
    latest = dict(
        get_latest_per_key(images, ["id"], ["value"], nulls_win=nulls_win).collect()
    )
    assert latest == {
        "late arrival": "newer",
        "undated": undated,
        "two batches": "a second",
        None: "greater",
    }


def test_joins_match_null_keys_and_suffix_shared_columns(spark):
    left_df = create_small_dataframe(
        spark, [(1, "a"), (None, "b"), (2, "c")], "id int, note string"
    )
    right_df = create_small_dataframe(
        spark, [(1, "x"), (None, "y")], "id int, note string"
    )
    joined_df = null_safe_join(left_df, right_df, ["id"])
    assert joined_df.columns == ["id", "note_x", "note_y"]
    assert_same_rows(joined_df.collect(), [(1, "a", "x"), (None, "b", "y")])
    left_joined_df = null_safe_join(
        left_df, right_df.toDF("code", "remark"), ["id"], "left", right_on=["code"]
    )
    assert_same_rows(
        left_joined_df.collect(),
        [(1, "a", 1, "x"), (None, "b", None, "y"), (2, "c", None, None)],
    )


def test_aggregates_drop_null_keys_and_mean_skips_missing_values(spark):
    rows = [
        ("a", 1.0),
        ("a", 2.0),
        ("a", float("nan")),
        ("a", None),
        ("b", None),
        (None, 9.0),
    ]
    df = create_small_dataframe(spark, rows, "key string, value double")
    assert dict(group_mean(df, ["key"], "value").collect()) == {"a": 1.5, "b": None}
    assert dict(group_count(df, ["key"]).collect()) == {"a": 4, "b": 1}


@pytest.fixture
def skewed_rows():
    rng = random.Random(1)
    keys = [7] * 8 + [None] * 6 + list(range(10, 20))
    return [
        (
            rng.choice(keys),
            position,
            rng.choice([None, None, None, rng.randint(-9, 99)]),
        )
        for position in range(600)
    ]


@pytest.fixture(params=["whole groups", "sliced groups"])
def grouped(request, spark, as_if_huge, skewed_rows):
    df = create_small_dataframe(spark, skewed_rows, "key int, place int, value int")
    return df, (
        find_hot_keys(df, ["key"])
        if request.param == "sliced groups"
        else HotKeys(["key"])
    )


def test_only_keys_above_skew_threshold_are_hot(spark, as_if_huge, skewed_rows):
    df = create_small_dataframe(spark, skewed_rows, "key int, place int, value int")
    hot_keys = find_hot_keys(df, ["key"])
    assert {row.key for row in df.filter(hot_keys.slice_count() > 1).collect()} == {
        7,
        None,
    }


def test_window_measures_match_python_reference(grouped, skewed_rows):
    df, hot_keys = grouped
    result = ordered.add_window_measures(
        df,
        hot_keys,
        ["place"],
        so_far=ordered.sum_before("value"),
        record=ordered.max_before("value"),
        previous=ordered.last_before("value"),
        following=ordered.next_value("place"),
        least=ordered.group_aggregate(F.min, "value"),
        size=ordered.group_aggregate(F.sum, "1"),
    )
    expected = []
    for key, position, value in skewed_rows:
        group = [(p, v) for k, p, v in skewed_rows if k == key]
        preceding = [v for p, v in group if p < position and v is not None]
        next_position = min((p for p, _ in group if p > position), default=None)
        group_min = min((v for _, v in group if v is not None), default=None)
        running_measures = (
            sum(preceding),
            max(preceding, default=None),
            preceding[-1] if preceding else None,
        )
        expected.append(
            (
                key,
                position,
                value,
                *running_measures,
                next_position,
                group_min,
                len(group),
            )
        )
    assert_same_rows(result.collect(), expected)


def test_medians_are_exact(grouped, skewed_rows):
    df, hot_keys = grouped
    values_by_key = defaultdict(list)
    for key, _, value in skewed_rows:
        if value is not None:
            values_by_key[key].append(Decimal(value) / 100)
    decimal_df = df.withColumn("value", F.expr("CAST(value * 0.01 AS decimal(18,2))"))
    expected = [
        (key, statistics.median(group), len(group))
        for key, group in values_by_key.items()
    ]
    assert_same_rows(
        ordered.compute_medians(decimal_df, hot_keys, "value").collect(), expected
    )


@pytest.mark.parametrize("how", ["inner", "left"])
def test_salted_join_matches_dict_lookup(spark, grouped, skewed_rows, how):
    df, hot_keys = grouped
    names = {7: "large", None: "walk-in", 10: "small", 99: "unused"}
    dimension_df = create_small_dataframe(
        spark, list(names.items()), "key bigint, name string"
    )
    expected = [
        (*row, names.get(row[0]))
        for row in skewed_rows
        if how == "left" or row[0] in names
    ]
    assert_same_rows(
        salted_join(df, dimension_df, hot_keys, ["place"], how).collect(), expected
    )


def test_salted_join_distributes_hot_key_across_partitions(spark, as_if_huge):
    fact_df = spark.range(90_000).selectExpr("id", "IF(id < 30000, 0, id) AS key")
    with override_spark_conf(
        spark, {MIN_HOT_ROWS_SETTING: 1000, "spark.sql.adaptive.enabled": False}
    ):
        joined_df = salted_join(
            fact_df,
            spark.range(90_000).toDF("key"),
            find_hot_keys(fact_df, ["key"]),
            ["id"],
        )
        partition_sizes = [
            row["count"]
            for row in joined_df.groupBy(F.spark_partition_id()).count().collect()
        ]
    assert sum(partition_sizes) == 90_000
    assert max(partition_sizes) < 90_000 / 4


def test_window_measures_distribute_hot_key_across_partitions(spark):
    df = spark.range(90_000).selectExpr("id", "IF(id < 30000, 0, id) AS key")
    with override_spark_conf(
        spark, {MIN_HOT_ROWS_SETTING: 1000, "spark.sql.adaptive.enabled": False}
    ):
        windowed_df = ordered.add_window_measures(
            df, find_hot_keys(df, ["key"]), ["id"], place=ordered.sum_before("1")
        )
        partition_stats = (
            windowed_df.groupBy(F.spark_partition_id())
            .agg(F.count("id"), F.sum("place"))
            .collect()
        )
    assert sum(position_sum for _, _, position_sum in partition_stats) == sum(
        range(30_000)
    )
    assert max(row_count for _, row_count, _ in partition_stats) < 90_000 / 4


def test_connected_components_match_python_reference(spark, as_if_huge):
    rng = random.Random(2)
    chain = [(vertex, vertex + 1) for vertex in range(60)]
    star = [(-1, leaf) for leaf in range(1000, 1200)]
    random_edges = [
        (rng.randrange(2000, 2100), rng.randrange(2000, 2100)) for _ in range(50)
    ]
    edges = chain + star + random_edges + chain[:5] + [(5000, 5000), (None, 3)]

    expected: list[frozenset] = []
    for edge in edges:
        if None not in edge and edge[0] != edge[1]:
            overlapping = [group for group in expected if group & set(edge)]
            expected = [group for group in expected if group not in overlapping] + [
                frozenset(edge).union(*overlapping)
            ]

    members = defaultdict(set)
    for vertex, component in connected_components(
        create_small_dataframe(spark, edges, "a bigint, b bigint")
    ).collect():
        members[component].add(vertex)
    assert set(map(frozenset, members.values())) == set(expected)
    assert all(label in group for label, group in members.items())


@pytest.mark.parametrize("partitions", [1, 5])
def test_counts_occurrences_of_hot_and_rare_rows(spark, as_if_huge, partitions):
    values = [None, 0.0] * 100 + [-0.0] + [i / 2 for i in range(50)] * 2 + [99.0]
    df = create_small_dataframe(
        spark, [(value,) for value in values], "`an.amount` double"
    )
    assert len(find_hot_keys(df, df.columns).slices) == 2
    assert_same_rows(
        count_row_occurrences(df, partitions).collect(), Counter(values).items()
    )
