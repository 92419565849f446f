"""Tests for reading raw CSV backup directories. All files, including the corrupt ones, are synthetic."""

import random
from datetime import datetime
from decimal import Decimal

import pytest
from tests.support import assert_same_rows, write_files
from tollkeep.errors import MalformedRecordError, MissingHistoryError
from tollkeep.plans.rawfiles.inspection import (
    infer_types,
    detect_schema_drift,
    validate_history_files,
)
from tollkeep.plans.rawfiles.scans import (
    union_batches_by_name,
    scan_batch,
    scan_history,
    scan_latest_batches,
)
from tollkeep.runtime import create_small_dataframe
from tollkeep.sources.raw_backups import RawBackups
from tollkeep.sources.stored_table import StoredTable
from tollkeep.tables import PLANS, RECORD_SCHEMA

FIRST_FILE = "east/plans/plans_20240301_100000.csv"
SECOND_FILE = "west 1+2/plans/plans_2024-03-08_10-00-00.csv"


@pytest.fixture(scope="module")
def backups(spark, tmp_path_factory):
    files = {
        FIRST_FILE: '\ufefftier,monthly_fee,updated_at\r\n"Two\r\nlines",1.5,2024-01-01\r\nGold,x,\r\nshort\r\nOld,1,soon',
        SECOND_FILE: "Note,monthly_fee,note,tier\nupper,2,lower,N/A\n",
        "east/plans_old/plans_old_20240301_100000.csv": "tier\nignored\n",
        f"{FIRST_FILE}.tmp": "tier\nignored\n",
    }
    return RawBackups.from_folder(
        spark, write_files(tmp_path_factory.mktemp("raw"), files)
    )


def make_raw_backups(spark, files):
    records = [
        (key, record_no, text)
        for key, texts in files.items()
        for record_no, text in enumerate(texts)
    ]
    return RawBackups(create_small_dataframe(spark, records, RECORD_SCHEMA))


def random_record(rng):
    def random_field():
        text = "".join(
            rng.choices(['"', ",", "\n", "\r\n", "a", "é", " "], k=rng.randint(0, 8))
        )
        return rng.choice(['"' + text.replace('"', '""') + '"', "plain", ""])

    malformed = rng.choice(['stray " quote', '"closed"early"'])
    return (
        malformed
        if rng.random() < 0.2
        else ",".join(random_field() for _ in range(rng.randint(2, 4)))
    )


def test_unclosed_quote_quarantines_one_record_when_next_quote_is_distant(
    spark, tmp_path
):
    lines = [
        "tier,monthly_fee",
        '"cut off',
        *(f"plan {i},1" for i in range(5000)),
        '"Gold, plus",2',
    ]
    billing_file = "east/billing/billing_20240301_100000.csv"
    raw_dir = write_files(
        tmp_path / "raw",
        {FIRST_FILE: "\n".join(lines), billing_file: "billing_id\n1\n"},
    )
    backups = RawBackups.from_folder(spark, raw_dir, tables=[PLANS])
    quarantine = StoredTable(spark, f"{tmp_path}/bad")
    assert scan_history(backups, PLANS, quarantine).count() == 5001
    assert [row.record_text for row in quarantine.read().collect()] == ['"cut off']
    assert backups.records.count() == len(lines)


def test_union_by_name_handles_thousands_of_columns(spark, tmp_path):
    extra_columns = [f"c{i:04}" for i in range(2001)]
    backups = make_raw_backups(
        spark,
        {
            FIRST_FILE: [
                ",".join(["tier", *extra_columns]),
                ",".join(["Gold", *extra_columns]),
            ]
        },
    )
    combined_df = union_batches_by_name(
        backups, PLANS, StoredTable(spark, str(tmp_path))
    )
    assert combined_df.collect() == [
        ("Gold", None, None, None, *extra_columns, FIRST_FILE)
    ]


def test_scan_casts_valid_records_and_quarantines_invalid_records(
    spark, backups, tmp_path
):
    quarantine = StoredTable(spark, str(tmp_path))
    assert_same_rows(
        scan_history(backups, PLANS, quarantine).collect(),
        [
            (
                "Two\r\nlines",
                Decimal("1.5"),
                None,
                datetime(2024, 1, 1),
                FIRST_FILE,
                datetime(2024, 3, 1, 10),
            ),
            (None, 2, None, None, SECOND_FILE, datetime(2024, 3, 8, 10)),
        ],
    )
    assert_same_rows(
        quarantine.read()
        .select("object_key", "record_no", "record_text", "reason")
        .collect(),
        [
            (FIRST_FILE, 2, "Gold,x,", "bad_value"),
            (FIRST_FILE, 3, "short", "bad_shape"),
            (FIRST_FILE, 4, "Old,1,soon", "bad_updated_at"),
        ],
    )


def test_strict_validation_raises_on_malformed_updated_at(spark, backups, tmp_path):
    with pytest.raises(MalformedRecordError, match=f"record 4 of {FIRST_FILE}"):
        validate_history_files(backups, StoredTable(spark, str(tmp_path)), strict=True)


def test_scan_batch_reads_only_requested_batch_and_raises_if_missing(backups):
    assert [
        row.monthly_fee for row in scan_batch(backups, PLANS, SECOND_FILE).collect()
    ] == [2]
    with pytest.raises(MissingHistoryError):
        scan_batch(backups, PLANS, "east/plans/plans_20240302_100000.csv")


def test_union_by_name_preserves_unknown_columns_differing_only_in_case(
    spark, backups, tmp_path
):
    combined_df = union_batches_by_name(
        backups, PLANS, StoredTable(spark, str(tmp_path))
    )
    assert combined_df.columns == [*PLANS.columns, "Note", "note_2", "object_key"]
    assert_same_rows(
        combined_df.select("Note", "note_2").collect(),
        [(None, None), ("upper", "lower")],
    )


def test_latest_batch_is_selected_by_timestamp_then_object_key_even_if_empty(spark):
    files = {
        "a/plans/plans_20240301_100000.csv": ["tier", "older with the greater key"],
        "a/plans/plans_2024-03-02_10-00-00.csv": ["tier", "newer"],
        "b/plans/plans_2024-03-01_10-00-00.csv": ["tier", "lesser key"],
        "b/plans/plans_20240301_100000.csv": ["tier", "greater key"],
        "c/plans/plans_20240301_100000.csv": ["tier", "superseded"],
        "c/plans/plans_20240302_100000.csv": ["tier"],
    }
    latest_df = scan_latest_batches(make_raw_backups(spark, files), PLANS)
    assert sorted(row.tier for row in latest_df.collect()) == ["greater key", "newer"]


def test_type_inference_handles_boundary_values(spark):
    records = [
        "a,b,c,d,e,f",
        f'-{"9" * 18},{"1" * 19},1,1.5,1,NA',
        '"2",2,,2,2.,',
        "too,short",
    ]
    inferred = (
        infer_types(make_raw_backups(spark, {FIRST_FILE: records}))
        .orderBy("column_position")
        .collect()
    )
    assert [row.inferred_type for row in inferred] == [
        "integer",
        "float",
        "float",
        "float",
        "text",
        "empty",
    ]


def test_schema_drift_distinguishes_reordered_from_added_and_duplicate_columns(spark):
    headers = ["a,b", '"a",b', "a,Z,c,b", "a,Z,c,b,a", '"broken', "b,a"]
    files = {
        f"a/plans/plans_2024030{day}_100000.csv": [header]
        for day, header in enumerate(headers, 1)
    }
    drift_df = detect_schema_drift(make_raw_backups(spark, files)).orderBy("object_key")
    changes = drift_df.select("added_columns", "removed_columns", "reordered").collect()
    assert changes == [("Z,c", "", False), ("", "", False), ("", "Z,c", True)]
