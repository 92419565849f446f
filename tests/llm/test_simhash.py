"""Test SimHash fingerprints and near-duplicate clusters against a brute-force pairwise reference."""

import random
import re
from itertools import combinations

import numpy as np
import pytest
import xxhash

from tests.llm.corpus import documents, random_text, add_conflicting_columns, words
from tests.support import assert_same_rows
from tollkeep.llm.pigeonring import Ring, find_spanning_edges
from tollkeep.llm.queries import read_table, simhash_classes
from tollkeep.llm.simhash import drop_near_duplicates, cluster_near_duplicates
from tollkeep.runtime import create_small_dataframe, override_spark_conf


def reference_simhash(text):
    tokens = re.findall(
        r"[^\x20\x09-\x0D]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
    )
    shingles = [
        " ".join(tokens[start : start + 4])
        for start in range(max(len(tokens) - 3, min(len(tokens), 1)))
    ]
    hashes = np.array(
        [xxhash.xxh64(shingle.encode(), seed=42).intdigest() for shingle in shingles],
        np.uint64,
    )
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * np.count_nonzero(hashes >> bit & 1) > len(hashes)
    )


def reference_components(vertices, edges):
    components = {vertex: frozenset([vertex]) for vertex in vertices}
    for left, right in edges:
        if components[left] is not components[right]:
            components |= dict.fromkeys(
                merged := components[left] | components[right], merged
            )
    return components


def reference_hamming_components(fingerprints, max_distance):
    pairs = combinations(set(fingerprints), 2)
    return reference_components(
        fingerprints,
        (
            pair
            for pair in pairs
            if ((pair[0] ^ pair[1]) % (1 << 64)).bit_count() <= max_distance
        ),
    )


def reference_clusters(rows):
    fingerprints = [(doc_id, reference_simhash(text)) for doc_id, text in rows]
    components = reference_hamming_components(
        [fingerprint for _, fingerprint in fingerprints], 4
    )
    return [
        (
            doc_id,
            f"{fingerprint:016x}",
            min(
                (
                    n
                    for n, other in fingerprints
                    if other in components[fingerprint] and n is not None
                ),
                default=None,
            ),
        )
        for doc_id, fingerprint in fingerprints
    ]


@pytest.fixture(scope="module")
def odd_rows():
    rng = random.Random(1)
    tokens, rows = words(rng, 600), []
    for doc_id in range(60, 20, -1):
        tokens[rng.randrange(600)] = "edit"
        rows.append((doc_id, " ".join(tokens)))
    short_rows = [
        (1, None),
        (2, ""),
        (None, " \t\n"),
        (3, "One\x0btwo"),
        (4, "one two "),
        (5, "É"),
        (6, "é"),
        (7, "a\xa0b"),
    ]
    return [
        *rows,
        *short_rows,
        (None, "nameless"),
        (8, random_text(rng, 200_000)),
        *[(9, "a b c d e")] * 3,
        (9, "other text"),
    ]


@pytest.mark.parametrize("distance", [0, 1, 2, 4, 7, 12])
def test_pigeonring_filter_has_no_false_negatives(distance):
    rng = random.Random(distance)
    ring = Ring(distance)
    clustered_flips = [
        rng.sample(range(start, start + 14), distance)
        for start in range(64)
        for _ in range(30)
    ]
    bit_flips = [
        *clustered_flips,
        *(rng.sample(range(64), rng.randint(0, distance)) for _ in range(20_000)),
    ]
    differences = np.array(
        [sum(1 << bit % 64 for bit in bits) for bits in bit_flips], np.uint64
    )
    matched = np.zeros(len(differences), bool)
    for start, mask in ring.keys():
        viable = ring.viable(differences, np.full(len(differences), start))
        matched[viable[differences[viable] & np.uint64(mask) == 0]] = True
    assert matched.all()


def test_pigeonring_filter_prunes_most_false_positives():
    ring = Ring(4)
    start, mask = next(ring.keys())
    differences = np.random.default_rng(1).integers(
        1 << 64, size=10_000, dtype=np.uint64
    ) & ~np.uint64(mask)
    assert (
        mask.bit_count() >= 24
        and len(ring.viable(differences, np.full(10_000, start))) < 20
    )


def test_edges_span_connected_components_across_tiles_and_batches(spark, as_if_huge):
    rng = random.Random(2)
    dense_cluster = {
        sum(1 << bit for bit in rng.sample(range(20), 5)) for _ in range(300)
    }
    chain = [rng.getrandbits(64)]
    for _ in range(300):
        chain.append(
            chain[-1]
            ^ sum(1 << bit for bit in rng.sample(range(64), rng.choice([1, 4, 4, 5])))
        )
    fingerprints = (
        np.array(sorted(dense_cluster | set(chain)), np.uint64).view(np.int64).tolist()
    )
    fingerprints_df = create_small_dataframe(
        spark, [(value,) for value in fingerprints], "fingerprint long"
    )
    with override_spark_conf(
        spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": 37}
    ):
        edges = find_spanning_edges(fingerprints_df, 4, tile_rows=50).collect()
    assert reference_components(fingerprints, edges) == reference_hamming_components(
        fingerprints, 4
    )


def test_clusters_match_reference_on_edge_cases(spark, odd_rows):
    docs = add_conflicting_columns(
        documents(spark, odd_rows), "fingerprint", "component_id", "document"
    )
    assert_same_rows(
        cluster_near_duplicates(docs).collect(), reference_clusters(odd_rows)
    )


def test_deduplication_keeps_one_row_per_cluster(spark, odd_rows):
    docs = add_conflicting_columns(
        documents(spark, odd_rows), "fingerprint", "count", "leader"
    )
    representatives = {
        row
        for row, (doc_id, _, min_id) in zip(odd_rows, reference_clusters(odd_rows))
        if doc_id == min_id
    }
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    assert_same_rows([row[:2] for row in deduplicated_df.collect()], representatives)


def test_empty_input_produces_no_clusters(spark):
    assert cluster_near_duplicates(documents(spark, [])).collect() == []


def test_simhash_query_matches_brute_force_reference(spark, sample_tables):
    rows = (
        read_table(spark, sample_tables, "documents").select("doc_id", "text").collect()
    )
    assert_same_rows(
        simhash_classes(spark, sample_tables).collect(), reference_clusters(rows)
    )
