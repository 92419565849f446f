"""Test WARC archives for lossless round trips, gzip compatibility and failure recovery."""

import base64
import gzip
import hashlib
import random
import re
from pathlib import Path

import pytest
from pyspark.errors import PythonException

from tests.llm.corpus import pages, random_text, add_conflicting_columns
from tests.support import SimulatedCrash, assert_same_rows
from tollkeep.llm import warc
from tollkeep.llm.queries import warc_round_trip
from tollkeep.llm.warc import read_warc, write_warc
from tollkeep.llm.warc_files import write_shard

WRITE_OPTIONS = {"shards": 4, "max_file_bytes": 8000}


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(1)
    texts = [random_text(rng, 200) for _ in range(100)] + ["the same page"] * 50
    return [
        (page_id, f"http://site{rng.randrange(9)}.example/{page_id}", text)
        for page_id, text in enumerate(texts)
    ]


@pytest.fixture(scope="module")
def archive(spark, rows, tmp_path_factory):
    archive_dir = tmp_path_factory.mktemp("warc") / "a folder%20"
    return (
        archive_dir,
        write_warc(pages(spark, rows), str(archive_dir), **WRITE_OPTIONS).collect(),
    )


def read_shard_files(archive_dir):
    return {
        path.name: path.read_bytes()
        for path in sorted(Path(archive_dir).glob("shard-*.warc.gz"))
    }


def test_files_are_sorted_split_by_size_and_listed_in_manifest(rows, archive):
    archive_dir, manifest = archive
    files = read_shard_files(archive_dir)
    manifest_files = {
        entry.file_name: (entry.file_bytes, entry.sha256) for entry in manifest
    }
    assert manifest_files == {
        name: (len(content), hashlib.sha256(content).hexdigest())
        for name, content in files.items()
    }
    assert {entry.shard for entry in manifest} == {0, 1, 2, 3}
    assert (
        len(files) > 8
        and max(map(len, files.values())) <= WRITE_OPTIONS["max_file_bytes"]
    )
    text = gzip.decompress(b"".join(files.values())).decode()
    assert text.count("WARC/1.1\r\nWARC-Type: warcinfo") == len(files)
    assert re.findall(r"WARC-Target-URI: (\S+)", text) == sorted(
        url for _, url, _ in rows
    )


def test_output_is_byte_identical_after_task_failure_and_row_reordering(
    spark, rows, archive, tmp_path
):
    def yield_records_then_crash():
        yield from [b"made up", b"for the test"]
        raise SimulatedCrash

    with pytest.raises(SimulatedCrash):
        list(write_shard(str(tmp_path), 0, yield_records_then_crash(), "", 1, 1))
    with pytest.raises(FileNotFoundError):
        read_warc(spark, str(tmp_path))
    write_warc(pages(spark, rows[::-1]).repartition(3), str(tmp_path), **WRITE_OPTIONS)
    assert read_shard_files(tmp_path) == read_shard_files(archive[0])

    truncated_file = next(tmp_path.glob("shard-*"))
    truncated_file.write_bytes(b"")
    with pytest.raises(PythonException, match="the manifest says"):
        read_warc(spark, str(tmp_path)).count()


def test_committed_archive_is_not_overwritten(spark, archive):
    with pytest.raises(FileExistsError):
        write_warc(pages(spark, []), str(archive[0]))


def test_payloads_round_trip_and_small_payloads_are_not_deduplicated(
    spark, tmp_path, monkeypatch, as_if_huge
):
    monkeypatch.setattr(warc, "_COPIES_PER_ENTRY", 7)
    # Synthetic page content that looks like a WARC record.
    warc_like_text = "é\0\r\n\r\nWARC/1.1\r\nContent-Length: 0\r\n\r\n"
    input_rows = [
        *[(1, "http://a/", warc_like_text)] * 40,
        *[(2, "http://b/ \r\nX: y", "tiny")] * 20,
        (None, None, None),
    ]
    manifest = write_warc(
        pages(spark, input_rows), str(tmp_path), min_revisit_bytes=5, shards=6
    ).collect()
    records = read_warc(spark, str(tmp_path)).collect()
    assert max(entry.records for entry in manifest) < 20
    assert len({record.record_id for record in records}) == len(input_rows)
    assert_same_rows(
        [
            (record.page_id, record.url, record.record_type, record.payload)
            for record in records
        ],
        [
            (1, "http://a/", "response", warc_like_text.encode()),
            *[(1, "http://a/", "revisit", None)] * 39,
            *[(2, "http://b/%20%0D%0AX:%20y", "response", b"tiny")] * 20,
            (None, "about:blank", "response", b""),
        ],
    )


@pytest.mark.parametrize("empty", [False, True])
def test_round_trip_query_returns_record_metadata_for_every_page(
    spark, rows, tmp_path, empty
):
    edge_cases = [
        (-5, None, None),
        (-7, "", ""),
        (None, "x", "the same page"),
        (900, "é", "é" * 3_000_000),
    ]
    input_rows = [] if empty else rows + edge_cases + [(901, "", "b")] * 2
    add_conflicting_columns(
        pages(spark, input_rows), "payload", "key", "shard"
    ).write.parquet(str(tmp_path / "pages.parquet"))
    page_id_by_payload, expected = {}, []
    for page_id, _, html in sorted(
        input_rows, key=lambda row: (row[0] is not None, row[0]), reverse=True
    ):
        payload = (html or "").encode()
        digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
        record_type = "revisit" if payload in page_id_by_payload else "response"
        expected.append(
            (
                page_id,
                len(payload),
                digest,
                record_type,
                page_id_by_payload.get(payload),
            )
        )
        page_id_by_payload.setdefault(payload, page_id)
    assert_same_rows(warc_round_trip(spark, str(tmp_path)).collect(), expected)
