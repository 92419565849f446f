"""Near-duplicate detection using connected components of SimHash fingerprints within a small Hamming distance.

Texts are split on ASCII whitespace, with A-Z lowercased. A fingerprint bit is set if it is set in more than half of
the XXH64 hashes of a text's shingles, duplicates included, so a tie gives 0. A text shorter than the shingle size is
one shingle. A null or blank text has fingerprint 0, which is clustered like any other. Texts are never truncated.

Fingerprints are deduplicated before the search, so any number of exact duplicates contributes only one row to it.
"""

from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from tollkeep.llm.frames import (
    document_key,
    salted_lookup_join,
    temp_column_name,
    sanitized_text,
)
from tollkeep.llm.pigeonring import find_spanning_edges
from tollkeep.llm.tasks import Batches, rebatch_by_bytes, map_batches
from tollkeep.operators.components import connected_components
from tollkeep.operators.joins import broadcast_or_salted_join
from tollkeep.runtime import materialize

HASH_SEED = 42

_HASH_BATCH_SIZE = 1 << 15


def fingerprint(text: bytes, shingle_size: int) -> int:
    """Return the SimHash of a UTF-8 text as a signed 64-bit integer."""
    words = text.lower().split()
    shingles = map(
        b" ".join,
        zip(*(words[offset:] for offset in range(min(shingle_size, len(words))))),
    )
    hashes = np.fromiter(map(xxh64_intdigest, shingles, repeat(HASH_SEED)), np.uint64)
    bit_counts = np.zeros(64, np.int64)
    for start in range(0, len(hashes), _HASH_BATCH_SIZE):
        bits = np.unpackbits(hashes[start : start + _HASH_BATCH_SIZE].view(np.uint8))
        bit_counts += bits.reshape(-1, 64).sum(axis=0, dtype=np.uint16)
    return np.packbits(2 * bit_counts > len(hashes)).view(np.int64).item()


def cluster_near_duplicates(
    docs: DataFrame, shingle_size: int = 4, max_distance: int = 4
) -> DataFrame:
    """Return each row's ``doc_id``, ``fingerprint`` (16 hex digits) and ``component_id`` (its cluster's minimum id).

    Every row is returned, including duplicates, and is clustered by its own text. Null ids are ignored when choosing
    ``component_id``, which is null only if all ids in the cluster are. Empty input produces empty output. Other
    columns are ignored.
    """
    return _assign_clusters(docs, shingle_size, max_distance).selectExpr(
        "document.doc_id",
        "lower(lpad(hex(fingerprint), 16, '0')) AS fingerprint",
        "leader.doc_id AS component_id",
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_size: int = 4, max_distance: int = 4
) -> DataFrame:
    """Keep exactly one row per cluster, the one with the smallest id, with its columns unchanged.

    Null ids sort last. Ties on id are broken by text hash; among rows with the same id and text, an arbitrary one is
    kept. Texts are not shuffled as long as the measured set of documents to remove is small enough to broadcast.
    """
    key_col = temp_column_name()
    keep_col = temp_column_name()
    duplicates_df = materialize(
        _assign_clusters(docs, shingle_size, max_distance)
        .groupBy(
            F.col("document").alias(key_col),
            F.expr("document = leader").alias(keep_col),
        )
        .count()
        .filter(f"count > 1 OR NOT {keep_col}")
        .drop("count")
    )
    keyed_df = docs.withColumn(key_col, document_key())
    deduped_df = broadcast_or_salted_join(
        keyed_df, duplicates_df.select(key_col), [key_col], [key_col], "anti"
    )
    if not (
        duplicated_leaders_df := duplicates_df.filter(keep_col).select(key_col)
    ).isEmpty():
        deduped_df = deduped_df.union(
            broadcast_or_salted_join(
                keyed_df, duplicated_leaders_df, [key_col], [key_col], "semi"
            ).dropDuplicates([key_col])
        )
    return deduped_df.drop(key_col)


def _assign_clusters(
    docs: DataFrame, shingle_size: int, max_distance: int
) -> DataFrame:
    """Return each row's ``document`` key, its ``fingerprint`` and its cluster representative's key as ``leader``."""
    if shingle_size < 1:
        raise ValueError("shingle_words must be positive")

    def hash_texts(batches: Batches) -> Batches:
        for batch in rebatch_by_bytes(batches):
            fingerprints = [
                fingerprint(text, shingle_size)
                for text in batch["text"].cast(pa.binary()).to_pylist()
            ]
            yield pa.record_batch(
                {
                    "document": batch["document"],
                    "fingerprint": pa.array(fingerprints, pa.int64()),
                }
            )

    texts_df = docs.select(document_key().alias("document"), sanitized_text())
    schema = "document struct<doc_id: long, text_hash: long>, fingerprint long"
    fingerprints_df = materialize(map_batches(texts_df, hash_texts, schema))
    min_document = F.expr(
        "min(struct(document.doc_id IS NULL AS nameless, document)) AS claim"
    )
    distinct_df = materialize(fingerprints_df.groupBy("fingerprint").agg(min_document))

    components_df = connected_components(
        find_spanning_edges(distinct_df, max_distance)
    ).toDF("fingerprint", "component")
    members_df = materialize(distinct_df.join(components_df, "fingerprint"))
    component_leaders_df = members_df.groupBy("component").agg(
        F.min("claim").alias("winner")
    )
    clustered_df = salted_lookup_join(
        members_df, component_leaders_df, ["component"], ["fingerprint"]
    ).select("fingerprint", "winner")
    leaders_df = distinct_df.join(clustered_df, "fingerprint", "left").selectExpr(
        "fingerprint", "coalesce(winner, claim).document AS leader"
    )
    return salted_lookup_join(
        fingerprints_df, leaders_df, ["fingerprint"], ["document"]
    )
