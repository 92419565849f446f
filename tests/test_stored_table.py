"""Tests for StoredTable correctness and the read and write amplification of small writes."""

import random
from pathlib import Path
from unittest.mock import patch
from urllib.parse import urlparse

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from tests.support import assert_same_rows, get_file_mtimes, get_physical_plan
from tollkeep.plans.history.state import merge_delta
from tollkeep.runtime import create_small_dataframe
from tollkeep.sources import stored_table
from tollkeep.sources.stored_table import MIN_LAYERS_PER_MERGE, StoredTable


def input_files(df):
    return [Path(urlparse(uri).path) for uri in df.inputFiles()]


def total_bytes(paths):
    return sum(path.stat().st_size for path in paths)


@pytest.mark.parametrize("bucketed", [False, True])
def test_upserts_and_deletes_match_reference_dict_across_compactions(
    spark, tmp_path, monkeypatch, bucketed
):
    if bucketed:
        monkeypatch.setattr(
            stored_table,
            "_bucket_count",
            lambda row_count: 1 << (row_count // 8).bit_length(),
        )
    rng, keys, expected = random.Random(3), [None, *range(19)], {}
    for step, batch_size in enumerate([20, 3, 3, 3, 3, 9, 1, 3]):
        changes = [
            (key, step, rng.random() < 0.3) for key in rng.sample(keys, batch_size)
        ]
        table = StoredTable(spark, str(tmp_path), "key int, value int", ["key"])
        table.upsert(
            create_small_dataframe(
                spark, changes, "key int, value int, _deleted boolean"
            )
        )
        expected |= {key: None if deleted else value for key, value, deleted in changes}
        active_rows = [
            (key, value) for key, value in expected.items() if value is not None
        ]
        assert_same_rows(
            StoredTable(spark, str(tmp_path)).read().collect(), active_rows
        )

        lookup_keys = rng.choices(keys, k=step)
        matched_df = table.rows_for(
            create_small_dataframe(spark, [(key,) for key in lookup_keys], "key long")
        )
        assert_same_rows(
            matched_df.collect(), [row for row in active_rows if row[0] in lookup_keys]
        )


def test_single_row_deltas_have_low_read_and_write_amplification(spark, tmp_path):
    def make_records_df(start, end, updated_at):
        columns = [
            "id",
            "md5(string(id)) AS note",
            f"TIMESTAMP_NTZ '{updated_at}' AS updated_at",
        ]
        return spark.range(start, end).selectExpr(*columns)

    state = StoredTable(spark, str(tmp_path), keys=["id"])
    table_bytes = total_bytes(
        input_files(state.replace(make_records_df(0, 300_000, "2024-01-01")))
    )
    mtimes_before = get_file_mtimes(tmp_path)
    for key in range(9):
        merge_delta(state, make_records_df(key, key + 1, "2024-01-02"))
    assert total_bytes(input_files(state.rows_for(spark.range(1)))) < table_bytes / 25
    assert (
        total_bytes(get_file_mtimes(tmp_path).keys() - mtimes_before.keys())
        < table_bytes / 100
    )
    assert sorted(
        row["count"] for row in state.read().groupBy("updated_at").count().collect()
    ) == [9, 299_991]


@pytest.mark.parametrize(
    ("bucketed", "keys", "joins"),
    [
        pytest.param(False, [None, 3, 3, 50], False, id="small table"),
        pytest.param(False, [], False, id="no rows"),
        pytest.param(True, [None, 3, 50, *range(25)], False, id="most keys"),
        pytest.param(True, [None, 3, 50, *range(8)], True, id="few keys"),
        pytest.param(True, [3] * 40, True, id="one hot key"),
    ],
)
def test_merge_joins_on_keys_only_when_selective(
    spark, tmp_path, monkeypatch, bucketed, keys, joins
):
    def make_records_df(ids, updated_at):
        ids_df = create_small_dataframe(spark, [(key,) for key in ids], "id long")
        return ids_df.selectExpr("id", f"TIMESTAMP_NTZ '{updated_at}' AS updated_at")

    if bucketed:
        monkeypatch.setattr(stored_table, "_bucket_count", lambda row_count: 2)
    state = StoredTable(spark, str(tmp_path), keys=["id"])
    state.replace(make_records_df([None, *range(39)], "2024-01-01"))
    with patch.object(state, "upsert", wraps=state.upsert) as upsert_spy:
        merge_delta(state, make_records_df(keys, "2024-01-02"))
    assert ("Join" in get_physical_plan(upsert_spy.call_args.args[0])) == joins
    changes_df = state.changes(1).selectExpr("id", "replaced IS NULL")
    assert_same_rows(changes_df.collect(), [(key, key == 50) for key in set(keys)])


def test_small_table_increment_avoids_join_and_writes_only_given_keys(spark, tmp_path):
    schema = "key int, total long"
    table = StoredTable(spark, str(tmp_path), schema, ["key"])
    table.increment(
        create_small_dataframe(spark, [(None, 1), (1, 10), (2, 20), (3, 30)], schema),
        {"steps": 1},
    )
    table.upsert(
        create_small_dataframe(spark, [(3, 30, True)], f"{schema}, _deleted boolean")
    )
    with patch.object(table, "upsert", wraps=table.upsert) as upsert_spy:
        table.increment(
            create_small_dataframe(
                spark, [(None, 2), (1, 5), (1, -5), (3, 1), (4, None)], schema
            ),
            {"steps": 2},
        )
    assert "Join" not in get_physical_plan(upsert_spy.call_args.args[0])
    expected_changes = [(None, 3), (1, 10), (3, 1), (4, 0)]
    assert_same_rows(table.changes(2).collect(), expected_changes)
    assert_same_rows(table.read().collect(), [*expected_changes, (2, 20)])


def test_empty_upserts_record_progress_without_writing_data_files(spark, tmp_path):
    table = StoredTable(spark, str(tmp_path), keys=["id"])
    table.replace(spark.range(5))
    mtimes_before = get_file_mtimes(tmp_path / "data")
    for step in range(1, 10):
        table.upsert(spark.range(0), {"steps": step})
    assert get_file_mtimes(tmp_path / "data") == mtimes_before
    assert (
        table.progress("steps"),
        table.changes(1).collect(),
        table.read().count(),
    ) == (9, [], 5)


def test_appends_are_compacted_and_only_superseded_dirs_from_current_run_expire(
    spark, tmp_path
):
    StoredTable(spark, str(tmp_path)).append(spark.range(1))
    previous_run_dirs = [str(path) for path in (tmp_path / "data").iterdir()]
    table = StoredTable(spark, str(tmp_path))
    for i in range(1, 10):
        table.append(spark.range(i, i + 1))
    assert (
        len({path.parent for path in input_files(table.read())}) < MIN_LAYERS_PER_MERGE
    )

    table.expire(keep_versions=3)
    assert table.superseded_folders(keep_versions=3) == previous_run_dirs
    assert_same_rows(table.read().collect(), spark.range(10).collect())
    assert_same_rows(table.changes(7).collect(), spark.range(7, 10).collect())


@pytest.mark.parametrize(
    "write", [StoredTable.replace, StoredTable.append, StoredTable.upsert]
)
def test_failed_write_leaves_table_unchanged(spark, tmp_path, write):
    table = StoredTable(spark, str(tmp_path), keys=["id"])
    table.replace(spark.range(2))
    with pytest.raises((PySparkException, Py4JJavaError)):
        write(table, spark.range(100).filter(F.assert_true(F.col("id") < 99).isNull()))
    assert_same_rows(table.read().collect(), [(0,), (1,)])


def test_reader_keeps_snapshot_when_table_is_replaced(spark, tmp_path):
    table = StoredTable(spark, str(tmp_path))
    snapshot_df = table.replace(spark.range(2))
    table.replace(snapshot_df.selectExpr("id + 10 AS id"))
    assert_same_rows(snapshot_df.collect(), [(0,), (1,)])
    assert_same_rows(table.read().collect(), [(10,), (11,)])


def test_reading_unwritten_table_raises_unless_schema_is_declared(spark, tmp_path):
    assert StoredTable(spark, str(tmp_path), "id int").read().collect() == []
    with pytest.raises(FileNotFoundError):
        StoredTable(spark, str(tmp_path)).read()
