"""Tests for timestamp formatting, time zones and CSV parsing. The malformed inputs are synthetic."""

from datetime import UTC, date, datetime
from decimal import Decimal

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from tollkeep.functions import csv_text, times
from tollkeep.functions.sql_text import string_literal
from tollkeep.functions.times import TimestampStyle
from tollkeep.runtime import create_small_dataframe, override_spark_conf


def evaluate(spark, column, values, sql_type="string"):
    return [
        row[0]
        for row in create_small_dataframe(
            spark, [(v,) for v in values], f"x {sql_type}"
        )
        .select(column)
        .collect()
    ]


def test_converts_utc_run_time_to_local(spark):
    local_time = datetime(2024, 8, 27, 1, 30)
    assert times.local_run_time(datetime(2024, 8, 26, 20, tzinfo=UTC)) == local_time
    assert times.local_run_time(local_time, "Europe/London") == local_time
    assert evaluate(
        spark,
        times.to_local_time(F.col("x")),
        [datetime(2024, 8, 26, 20)],
        "timestamp_ntz",
    ) == [local_time]
    assert TimestampStyle.COMPACT.format(local_time) == "20240827_013000"
    assert TimestampStyle.DASHED.format(local_time) == "2024-08-27_01-30-00"


@pytest.mark.parametrize("style", TimestampStyle)
def test_timestamp_format_matches_python_and_round_trips(spark, style):
    session_dst_gap_ts = datetime(2024, 3, 10, 2, 30)
    timestamps = [
        session_dst_gap_ts,
        datetime(2024, 1, 1),
        datetime(2024, 1, 1, 0, 0, 10, 500),
    ]
    formatted = times.format_timestamp(F.col("x"), style)
    assert evaluate(spark, formatted, timestamps, "timestamp_ntz") == [
        style.format(ts) for ts in timestamps
    ]
    assert (
        evaluate(spark, times.parse_timestamp(formatted), timestamps, "timestamp_ntz")
        == timestamps
    )


def test_month_starts_across_year_boundary():
    assert times.month_starts(date(2024, 12, 15), date(2025, 1, 31)) == [
        datetime(2024, 12, 1),
        datetime(2025, 1, 1),
    ]


def test_splits_csv_records_into_fields(spark):
    cases = {
        "": [""],
        " a ,,b,": [" a ", "", "b", ""],
        '"a,b","say ""hi""",""': ["a,b", 'say "hi"', ""],
        '"x\r\ny",\\': ["x\r\ny", "\\"],
        '"' + 'long "" ' * 100_000 + '"': ['long " ' * 100_000],
        'a"b': None,
        '"a"b': None,
        '"open': None,
        "a\nb": None,
        '"a"\n': None,
    }
    fields = F.transform(csv_text.split_record("x"), csv_text.unescape)
    assert evaluate(spark, fields, cases) == list(cases.values())


@pytest.mark.parametrize(
    ("sql_type", "accepted", "refused"),
    [
        ("int", {"4.0": 4, "-007": -7}, ["4.00", "+4", "4 ", "2147483648", "NaN"]),
        (
            "bigint",
            {"9223372036854775807.0": 2**63 - 1},
            ["9223372036854775808", "1e3", "1\n"],
        ),
        (
            "decimal(18,2)",
            {"-1.5": Decimal("-1.50")},
            ["1.234", ".5", "1.", "10000000000000000"],
        ),
        (
            "date",
            {"2024-02-29": date(2024, 2, 29)},
            ["2023-02-29", "2024-2-9", "2024-02-29 00:00:00"],
        ),
        (
            "timestamp_ntz",
            {
                "2024-05-05": datetime(2024, 5, 5),
                "2024-05-05 01:02:03.5": datetime(2024, 5, 5, 1, 2, 3, 500_000),
            },
            [
                "2024-05-05T01:02:03",
                "2024-05-05 24:00:00",
                "2024-05-05 01:02:03.1234567",
            ],
        ),
        ("string", {"Null": "Null", " NA": " NA"}, csv_text.MISSING_TOKENS),
    ],
)
def test_parse_field_accepts_only_well_formed_values(
    spark, sql_type, accepted, refused
):
    parsed = evaluate(spark, csv_text.parse_field("x", sql_type), [*accepted, *refused])
    assert parsed == [*accepted.values(), *[None] * len(refused)]


def test_strict_cast_raises_on_malformed_input_with_ansi_disabled(spark):
    strict_cast = csv_text.cast_strictly("x", "timestamp_ntz")
    assert evaluate(spark, strict_cast, ["2024-01-02", "NaN", None]) == [
        datetime(2024, 1, 2),
        None,
        None,
    ]
    ansi_disabled = override_spark_conf(spark, {"spark.sql.ansi.enabled": False})
    with ansi_disabled, pytest.raises(PySparkException, match="Malformed x: soon"):
        evaluate(spark, strict_cast, ["soon"])


def test_string_literal_escapes_special_characters(spark):
    text = "it's \\n ${system:user.name}"
    assert evaluate(spark, F.expr(string_literal(text)), [""]) == [text]
