"""End-to-end CLI tests, from source tables to reports and streaming jobs."""

import re
import shutil

import pytest

from tests.support import (
    assert_same_rows,
    read_csv_lines,
    get_file_mtimes,
    make_df,
    write_files,
)
from tollkeep.cli import main
from tollkeep.errors import MissingHistoryError
from tollkeep.plans.reports.late_payments import late_payments
from tollkeep.sources.backup_store import BackupStore
from tollkeep.sources.locations import open_history_source
from tollkeep.sources.stored_table import StoredTable
from tollkeep.streaming.billing import LiveLatePayments
from tollkeep.tables import AUDIT_COLUMNS, PLANS

RAW_FILES = {
    "site/billing/billing_20240301_100000.csv": "bill_amount,billing_id,customer_id\n5,1001,7000.0\n7,1002,7000\n",
    "site/customer_information/customer_information_20240301_100000.csv": (
        "customer_id,connection_type,value_segment\n7000,Fibre,Gold\n"
    ),
    "site/plans/plans_20240301_100000.csv": "tier\nGold\n",
}


def run(command, *words, **options):
    flags = [
        arg
        for name, value in options.items()
        for arg in (f"--{name.replace('_', '-')}", str(value))
    ]
    main([command, *words, *flags])


@pytest.fixture(scope="module")
def rating_store(spark, awkward_tables, tmp_path_factory):
    output_dir = tmp_path_factory.mktemp("rating-run")
    run(
        "rating-run",
        source=awkward_tables,
        store=output_dir / "store",
        reports=output_dir,
        run_time="2024-12-31T10:00",
    )
    return output_dir / "store"


def test_billing_run_feeds_status_query_and_stream_commands(
    spark, awkward_tables, tmp_path, capsys
):
    store = tmp_path / "store"
    run(
        "billing-run",
        source=awkward_tables,
        store=store,
        reports=tmp_path / "reports",
        run_time="2024-12-31T04:30Z",
    )
    report = read_csv_lines(
        tmp_path / "reports/late_payment_analyses/run_stamp=20241231_100000"
    )

    run("status", store=store)
    assert capsys.readouterr().out.count("|2024-12-31 10:00:00|") == 5

    run("query", "top_late_payers", data=store, output=tmp_path / "top")
    top_late_payer = (
        StoredTable(spark, str(tmp_path / "top")).read().orderBy("late_rank").first()
    )
    assert report[1].startswith(f"{top_late_payer.customer_id},")

    run("stream-late-payments", store=store, state=tmp_path / "state")
    streamed_df = LiveLatePayments(spark, str(tmp_path / "state")).read()
    assert_same_rows(
        streamed_df.collect(), late_payments(BackupStore(spark, str(store))).collect()
    )


def test_generates_reports_from_raw_files(spark, tmp_path):
    raw_dir = write_files(tmp_path / "raw", RAW_FILES)
    run(
        "raw-reports",
        raw=raw_dir,
        reports=tmp_path / "out",
        quarantine=tmp_path / "bad",
        run_time="2024-03-02",
    )
    assert read_csv_lines(
        tmp_path / "out/billing_amount_analysis/run_stamp=20240302_000000"
    )[1:] == ["Gold,6.0"]


def test_raw_commands_support_string_ids(spark, tmp_path):
    files = {
        name: re.sub(r"7000(\.0)?", "C-7", text) for name, text in RAW_FILES.items()
    }
    raw_dir = write_files(tmp_path / "raw", files)
    run(
        "raw-reports",
        raw=raw_dir,
        reports=tmp_path,
        quarantine=tmp_path / "bad",
        run_time="2024-03-02",
        id_type="string",
    )
    assert read_csv_lines(tmp_path / "late_payment_analyses/run_stamp=20240302_000000")[
        1:
    ] == ["C-7,Gold,Fibre,2"]
    run("raw-validate", raw=raw_dir, quarantine=tmp_path / "invalid", id_type="string")
    assert StoredTable(spark, str(tmp_path / "invalid")).read().isEmpty()
    run("stream-raw", raw=raw_dir, state=tmp_path / "imported", id_type="string")
    assert late_payments(
        open_history_source(spark, tmp_path / "imported")
    ).collect() == [("C-7", "Gold", "Fibre", 2)]


def test_backs_up_any_table_with_audit_timestamps(spark, tmp_path):
    usage_df = make_df(
        spark,
        {"minutes": "int", **AUDIT_COLUMNS},
        {"minutes": 5, "updated_at": "2024-01-01"},
    )
    usage_df.write.parquet(str(tmp_path / "roaming_source.parquet"))
    run(
        "backup",
        source=tmp_path,
        store=tmp_path / "store",
        only="roaming",
        run_time="2024-03-02",
    )
    backup_lines = read_csv_lines(
        tmp_path / "store/roaming/backup_stamp=20240302_000000"
    )
    assert backup_lines == [
        "minutes,created_at,updated_at",
        "5,,2024-01-01 00:00:00.000000",
    ]


def test_new_store_uses_imported_history_and_watermarks(
    spark, awkward_tables, tmp_path
):
    raw_dir = write_files(tmp_path / "raw", RAW_FILES)
    imported_dir = tmp_path / "imported"
    store = tmp_path / "store"
    run("stream-raw", raw=raw_dir, state=imported_dir)
    run("import-watermarks", source=awkward_tables, store=store)
    run(
        "billing-run",
        source=awkward_tables,
        store=store,
        archive=imported_dir,
        reports=tmp_path,
        run_time="2025-02-01",
    )

    assert "7000,Gold,Fibre,2" in read_csv_lines(
        tmp_path / "late_payment_analyses/run_stamp=20250201_000000"
    )
    assert (
        BackupStore(spark, str(store)).manifest("billing")[0].old_watermark.year == 2024
    )


def test_compaction_and_retention_preserve_report_and_restore_results(
    spark, awkward_tables, tmp_path
):
    compacted_dir = tmp_path / "smaller"
    run("compact", history=awkward_tables, table="billing", destination=compacted_dir)
    run(
        "retain",
        history=awkward_tables,
        table="customer_information",
        destination=compacted_dir,
        cut_off="2024-10-01",
    )
    expected_df = late_payments(open_history_source(spark, awkward_tables))
    assert_same_rows(
        late_payments(open_history_source(spark, compacted_dir)).collect(),
        expected_df.collect(),
    )

    run(
        "restore",
        history=compacted_dir,
        table="billing",
        destination=tmp_path / "restored",
        at="2030-01-01",
    )
    run(
        "rebuild",
        history=awkward_tables,
        table="billing",
        destination=tmp_path / "rebuilt",
    )
    restored_df, rebuilt_df = (
        StoredTable(spark, f"{tmp_path}/{name}/billing").read()
        for name in ("restored", "rebuilt")
    )
    assert_same_rows(
        restored_df.collect(), rebuilt_df.select(restored_df.columns).collect()
    )


@pytest.mark.parametrize(
    ("command", "options"),
    [
        ("watermarks", ["store"]),
        ("repair-watermarks", ["store", "history"]),
        ("backup", ["source", "store", "only"]),
        ("catch-up", ["source", "store", "table", "first_day", "last_day"]),
        ("rating-reports", ["history", "reports"]),
        ("erase", ["source", "history", "destination"]),
        ("stream-ingest", ["landing", "state", "table"]),
        ("stream-mirror", ["store", "state"]),
        ("stream-state", ["store", "state", "table"]),
        ("stream-tier-averages", ["store", "state", "reports"]),
        ("stream-daily-ratings", ["store", "state"]),
        ("stream-rating-reports", ["store", "state", "reports"]),
        ("stream-timeouts", ["store", "state"]),
    ],
)
def test_commands_run_against_rating_store(
    awkward_tables, rating_store, tmp_path, command, options
):
    store = shutil.copytree(rating_store, tmp_path / "store")
    option_values = {
        "source": awkward_tables,
        "store": store,
        "history": store,
        "state": tmp_path / "state",
        "reports": tmp_path / "reports",
        "landing": write_files(
            tmp_path / "landing", {"delta.csv": ",".join(PLANS.history_columns)}
        ),
        "destination": tmp_path / "erased",
        "table": "plans",
        "only": "plans",
        "first_day": "2025-01-01",
        "last_day": "2025-01-03",
    }
    run(command, **{name: option_values[name] for name in options})
    assert all(
        get_file_mtimes(option_values[name])
        for name in ("state", "reports", "destination")
        if name in options
    )


def test_errors_propagate_to_caller(spark, tmp_path):
    with pytest.raises(MissingHistoryError):
        run("billing-reports", history=tmp_path, reports=tmp_path)
    with pytest.raises(MissingHistoryError):
        run("backup", source=tmp_path, store=tmp_path, archive=tmp_path / "mistyped")
    with pytest.raises(SystemExit):
        run("query", "no_such_query", data=tmp_path)
