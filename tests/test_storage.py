"""Tests for commit logs, lossless CSV round trips and scratch directory cleanup."""

import csv
import random
from pathlib import Path
from urllib.parse import urlparse

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException

from tests.support import assert_same_rows
from tollkeep.runtime import (
    create_small_dataframe,
    materialize,
    get_shared_dir,
    scratch_scope,
)
from tollkeep.sources.csv_files import build_csv_writer, read_csv
from tollkeep.sources.files import CommitLog


def test_commit_log_rejects_duplicate_commit_number(spark, tmp_path):
    for commit_number in range(21):
        assert len(CommitLog(spark, str(tmp_path))) == commit_number
        CommitLog(spark, str(tmp_path)).write(
            commit_number, f"première {commit_number}"
        )
    with pytest.raises(FileExistsError):
        CommitLog(spark, str(tmp_path)).write(20, "second")
    assert CommitLog(spark, str(tmp_path)).read(20) == "première 20"


def test_csv_round_trips_arbitrary_text_and_is_readable_by_stdlib(spark, tmp_path):
    # Generate synthetic text from characters that CSV libraries treat specially.
    rng = random.Random(4)
    alphabet = [*"\",\\\n\r \t#'a\0\ufeff\x85\u2028é😀", "\r\n", "NA"]
    texts = [
        None,
        *("".join(rng.choices(alphabet, k=rng.randint(0, 6))) for _ in range(3000)),
    ]
    rows = [(text, i, text) for i, text in enumerate(texts)]
    schema = "first string, number int, last string"
    build_csv_writer(create_small_dataframe(spark, rows, schema)).save(
        str(tmp_path / "out")
    )

    assert_same_rows(
        read_csv(spark.read, str(tmp_path / "out"), schema).collect(), rows
    )
    for path in (tmp_path / "out").glob("*.csv"):
        with path.open(newline="", encoding="utf-8") as file:
            for record in csv.DictReader(file):
                assert (
                    record["first"]
                    == record["last"]
                    == (texts[int(record["number"])] or "")
                )


def test_read_csv_raises_on_column_order_mismatch(spark, tmp_path):
    (tmp_path / "part.csv").write_text("b,a\n1,2\n")
    with pytest.raises((PySparkException, Py4JJavaError)):
        read_csv(spark.read, str(tmp_path), "a int, b int").collect()


def test_scratch_scope_uses_shared_dir_and_cleans_up_only_its_own_files(spark):
    def get_input_dir(df) -> Path:
        return Path(urlparse(df.inputFiles()[0]).path).parent

    outer_dir = get_input_dir(materialize(spark.range(3)))
    with scratch_scope():
        scoped_dir = get_input_dir(materialize(spark.range(3)))
        assert (
            scoped_dir.is_relative_to(urlparse(get_shared_dir(spark)).path)
            and scoped_dir.exists()
        )
    assert outer_dir.exists() and not scoped_dir.exists()
