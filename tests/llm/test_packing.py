"""Test tokenized pieces against the reference tokenizer, and packing plans against lower bounds and naive best fit."""

import math
import os
import random
import re
import zlib
from collections import Counter, defaultdict
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.llm.corpus import documents, random_text, add_conflicting_columns
from tests.support import assert_same_rows, get_physical_plan
from tollkeep.llm import tokenizing
from tollkeep.llm.packing import assemble_sequences, pack_pieces
from tollkeep.llm.packing_plan import best_fit_decreasing, plan_sequences
from tollkeep.llm.queries import TOKENIZER_FILE, packed_pieces, read_table
from tollkeep.llm.tokenizing import Encoder, tokenize_pieces
from tollkeep.runtime import create_small_dataframe

HISTOGRAMS = st.dictionaries(st.integers(1, 40), st.integers(1, 12), max_size=12)


def tokenizer_file(name=TOKENIZER_FILE):
    return Path(os.environ["TOKENIZER_DIR"]) / name


def expected_pieces(rows, capacity):
    tokenizer = Tokenizer.from_file(str(tokenizer_file()))
    for doc_id, text in rows:
        ids = np.array(
            [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0], "<u4"
        )
        for piece, start in enumerate(range(0, len(ids), capacity)):
            yield doc_id, piece, start, len(ids[start : start + capacity]), ids[
                start : start + capacity
            ].tobytes()


def count_gapless_sequences(packed_rows, capacity):
    end_offsets = defaultdict(int)
    for row in sorted(packed_rows, key=lambda row: row.offset):
        assert row.offset == end_offsets[row.sequence_id]
        end_offsets[row.sequence_id] += row.length
    assert max(end_offsets.values()) <= capacity
    return len(end_offsets)


@pytest.mark.parametrize("name", [TOKENIZER_FILE, "byte_bpe_50k.json"])
def test_encoder_matches_tokenizer_under_cache_eviction(monkeypatch, name):
    monkeypatch.setattr(tokenizing, "_MEMO_BYTES", 2000)
    rng = random.Random(1)
    fragments = [
        *"aB'sΣİß1.,中😀 \t\n\r\x0b\x0c\x1c\0\x85\xa0́ ",
        "'ll",
        "<|endoftext|>",
        "  ",
    ]
    encoder = Encoder(tokenizer_file(name).read_text())
    tokenizer = Tokenizer.from_file(str(tokenizer_file(name)))
    for _ in range(10):
        texts = [
            "".join(rng.choices(fragments, k=rng.randint(0, 20))) for _ in range(200)
        ]
        ids, offsets = encoder.encode(pa.array(["skipped", *texts])[1:])
        expected = [
            tokenizer.encode(text, add_special_tokens=False).ids for text in texts
        ]
        assert [
            ids[start:end].tolist() for start, end in zip(offsets, offsets[1:])
        ] == expected


def test_encoder_matches_tokenizer_on_european_alphabets():
    rng = random.Random(3)
    letters = [
        chr(code_point) for code_point in range(0x460) if chr(code_point).isalpha()
    ]
    texts = [
        letter + "".join(rng.choices(letters[:240], k=3)) + suffix
        for letter in letters
        for suffix in ("", ".", ",")
    ]
    ids, offsets = Encoder(tokenizer_file().read_text()).encode(pa.array(texts))
    expected = Tokenizer.from_file(str(tokenizer_file())).encode_batch(
        texts, add_special_tokens=False
    )
    assert [ids[start:end].tolist() for start, end in zip(offsets, offsets[1:])] == [
        encoding.ids for encoding in expected
    ]


@settings(deadline=None)
@given(HISTOGRAMS)
def test_plan_assigns_each_piece_exactly_once(counts):
    plan = plan_sequences(counts, 40)
    assert all(sum(lengths) <= 40 and repeats > 0 for lengths, repeats in plan)
    assert (
        Counter(length for lengths, repeats in plan for length in lengths * repeats)
        == counts
    )


@settings(deadline=None)
@given(HISTOGRAMS)
def test_histogram_best_fit_matches_naive_best_fit(counts):
    bin_loads = []
    for length in sorted(Counter(counts).elements(), reverse=True):
        best_load = max((load for load in bin_loads if load + length <= 40), default=0)
        if best_load:
            bin_loads.remove(best_load)
        bin_loads.append(best_load + length)
    assert sorted(
        sum(lengths)
        for lengths, repeats in best_fit_decreasing(counts, 40)
        for _ in range(repeats)
    ) == sorted(bin_loads)


def test_exact_complement_packing_outperforms_best_fit_at_scale():
    counts = {51: 6 * 10**12, 27: 6 * 10**12, 26: 6 * 10**12, 23: 12 * 10**12}
    assert sorted(plan_sequences(counts, 100)) == [
        ((27, 27, 23, 23), 3 * 10**12),
        ((51, 26, 23), 6 * 10**12),
    ]
    assert (
        sum(pattern.repeats for pattern in best_fit_decreasing(counts, 100))
        == 11 * 10**12
    )


@pytest.mark.parametrize("typical", [30, 200, 700])
def test_packing_is_near_optimal_for_lognormal_lengths(typical):
    lengths = (
        np.random.default_rng(typical)
        .lognormal(math.log(typical), 0.9, 100_000)
        .astype(int)
        % 2048
        + 1
    )
    sequence_count = sum(
        pattern.repeats for pattern in plan_sequences(Counter(lengths.tolist()), 2048)
    )
    assert sequence_count <= 1.002 * lengths.sum() / 2048 + 1


def test_edge_case_documents_round_trip_through_packing(spark, as_if_huge):
    rng = random.Random(2)
    rows = [
        (1, None),
        (2, ""),
        (None, " \n"),
        (3, "a " * 63),
        (4, "a " * 64),
        (5, random_text(rng, 30_000)),
    ]
    rows += [(6, "the same row")] * 50 + [
        (doc_id, random_text(rng, rng.randint(1, 30))) for doc_id in range(7, 200)
    ]
    docs = add_conflicting_columns(documents(spark, rows), "piece", "length", "ids")
    pieces = add_conflicting_columns(
        tokenize_pieces(docs, tokenizer_file(), 64, 0), "row", "rank", "lane", "offset"
    )
    packed_df = pack_pieces(pieces, 64)
    packed_rows = packed_df.collect()
    assert_same_rows([row[:5] for row in packed_rows], expected_pieces(rows, 64))
    assert {(row.row, row.rank, row.lane) for row in packed_rows} == {("theirs",) * 3}

    sequences = assemble_sequences(packed_df).collect()
    assert len(sequences) == count_gapless_sequences(packed_rows, 64)
    unpacked_pieces = [
        (
            part.doc_id,
            part.piece,
            bytes(row.ids[4 * part.offset : 4 * (part.offset + part.length)]),
        )
        for row in sequences
        for part in row.pieces
    ]
    assert_same_rows(
        unpacked_pieces,
        [
            (doc_id, piece, ids)
            for doc_id, piece, _, _, ids in expected_pieces(rows, 64)
        ],
    )


def test_equal_length_pieces_shuffle_once_into_balanced_partitions_that_scale_with_input(
    spark, as_if_huge
):
    pieces = spark.range(20_000).selectExpr(
        "id % 3 AS doc_id", "id AS piece", "4 AS length"
    )
    packed_df = pack_pieces(pieces, 8, lane_tokens=4000).selectExpr(
        "*", "spark_partition_id() AS task"
    )
    packed_rows = packed_df.collect()
    partition_sizes = Counter(row.task for row in packed_rows)
    assert count_gapless_sequences(packed_rows, 8) == 10_000
    assert len(partition_sizes) == 20 and max(partition_sizes.values()) < 1150
    # The second shuffle is for the per-lane counts, not the pieces.
    assert (
        len(
            re.findall(
                r" Exchange \(\d+\)",
                get_physical_plan(packed_df).split("== Initial Plan ==")[0],
            )
        )
        == 2
    )


def test_empty_input_returns_no_pieces(spark):
    assert (
        pack_pieces(
            tokenize_pieces(documents(spark, []), tokenizer_file(), 8, 0), 8
        ).collect()
        == []
    )


@pytest.mark.parametrize("length", [None, 0, 9])
def test_invalid_piece_length_raises_value_error(spark, length):
    with pytest.raises(ValueError, match="no length from 1 to 8"):
        pack_pieces(
            create_small_dataframe(
                spark, [(1, 0, length)], "doc_id long, piece int, length long"
            ),
            8,
        )


def test_query_packs_all_documents_within_one_sequence_of_lower_bound(
    spark, sample_tables
):
    rows = (
        read_table(spark, sample_tables, "documents").select("doc_id", "text").collect()
    )
    packed_rows = packed_pieces(spark, sample_tables).collect()
    expected = [(*row[:4], zlib.crc32(row[4])) for row in expected_pieces(rows, 2048)]
    assert_same_rows([row[:5] for row in packed_rows], expected)
    assert (
        count_gapless_sequences(packed_rows, 2048)
        <= math.ceil(sum(row.length for row in packed_rows) / 2048) + 1
    )
