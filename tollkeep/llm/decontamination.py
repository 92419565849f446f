"""Benchmark decontamination: find documents that contain an exact or near-duplicate copy of a benchmark item.

A SimHash is computed for every item-sized window of every document. Multi-index search finds all item fingerprints
within a Hamming radius, and candidates are verified by exact cosine similarity over weighted word shingles. Shingles
are down-weighted by the number of items that contain them, so benchmark boilerplate does not cause false positives.
Matching ignores case and punctuation. Exact copies are always detected, as are sufficiently similar copies that
leave the first, middle or last third of an item of 24 or more words intact. Other copies are detected if one of
their windows is within the radius.

Null or empty texts and null or wordless items never match. An item shorter than a shingle requires an exact word
match. Texts and items are not truncated. Null and duplicate IDs are preserved, and each text is evaluated
independently. Ties between windows resolve to the first. An empty benchmark marks nothing as contaminated. Columns
other than ``doc_id``, ``item_id`` and ``text`` are never read.
"""

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tollkeep.llm.frames import (
    document_key,
    long_id,
    salted_lookup_join,
    sanitized_text,
    exclude_documents,
)
from tollkeep.llm.passages import Item, PassageFinder
from tollkeep.llm.tasks import Batches, rebatch_by_bytes, make_list_array, map_batches
from tollkeep.llm.words import hash_words
from tollkeep.operators.joins import broadcast_or_salted_join
from tollkeep.runtime import materialize

_PASSAGE_FIELD_TYPES = {
    "item_id": pa.int64(),
    "similarity": pa.float64(),
    "first_word": pa.int64(),
    "n_words": pa.int64(),
}
_LEAK_SCHEMA = "document struct<doc_id: long, text_hash: long>, item_id long, similarity double, first_word long, n_words long"
_INDEX_BYTES_PER_ITEM = 16_384


def find_leaks(
    docs: DataFrame,
    benchmark: DataFrame,
    *,
    shingle_words: int = 5,
    min_similarity: float = 0.8,
    radius: int = 11,
    block_bytes: int = 64 << 20,
) -> DataFrame:
    """Find passages in ``docs`` (``doc_id``, ``text``) similar to items in ``benchmark`` (``item_id``, ``text``).

    Returns deduplicated rows of ``document`` (``doc_id`` and a text hash), ``item_id``, ``similarity``, zero-based
    ``first_word`` and ``n_words``. Items are broadcast in blocks that use about ``block_bytes`` of executor memory,
    and the texts are scanned once per block and never shuffled. For large benchmarks, a ``radius`` of 7 or 3 is
    much faster but has lower recall on edited copies.
    """
    if shingle_words < 1 or radius < 0 or not 0 < min_similarity <= 1:
        raise ValueError(
            "shingle_words must be positive, radius not negative, and min_similarity in (0, 1]"
        )
    texts = docs.select(document_key().alias("document"), sanitized_text())

    def scan_documents(broadcast_items: Broadcast) -> DataFrame:
        def find_passages(batches: Batches) -> Batches:
            finder = None
            for batch in rebatch_by_bytes(batches, 1 << 20):
                finder = finder or PassageFinder(
                    broadcast_items.value, shingle_words, min_similarity, radius
                )
                if passages := list(finder.find(hash_words(batch["text"]))):
                    row_indices, *fields = zip(*passages)
                    columns = map(pa.array, fields, _PASSAGE_FIELD_TYPES.values())
                    yield pa.record_batch(
                        [batch["document"].take(list(row_indices)), *columns],
                        ["document", *_PASSAGE_FIELD_TYPES],
                    )

        leaks = materialize(map_batches(texts, find_passages, _LEAK_SCHEMA).distinct())
        broadcast_items.destroy()
        return leaks

    blocks = _iter_item_blocks(
        _compute_shingle_frequencies(benchmark, shingle_words), block_bytes
    )
    return reduce(
        DataFrame.union,
        (
            scan_documents(docs.sparkSession.sparkContext.broadcast(block))
            for block in blocks
        ),
    )


def build_contamination_report(docs: DataFrame, leaks: DataFrame) -> DataFrame:
    """Return ``doc_id``, ``contaminated``, ``n_passages`` and the best-matching passage for each row.

    The best passage has the highest similarity, with ties broken by lowest item ID. Its columns are null for clean rows.
    """
    best_passage = F.min(
        F.struct((-F.col("similarity")).alias("rank"), *_PASSAGE_FIELD_TYPES)
    )
    summary = leaks.groupBy("document").agg(
        F.count("*").alias("n_passages"), best_passage.alias("best")
    )
    keys = docs.select(document_key().alias("document"))
    return broadcast_or_salted_join(
        keys, summary, ["document"], ["document"], "left"
    ).selectExpr(
        "document.doc_id",
        "n_passages IS NOT NULL AS contaminated",
        "coalesce(n_passages, 0) AS n_passages",
        *(f"best.{name}" for name in _PASSAGE_FIELD_TYPES),
    )


def drop_contaminated(docs: DataFrame, leaks: DataFrame) -> DataFrame:
    """Drop the documents flagged by :func:`find_leaks`, leaving all columns unchanged."""
    return exclude_documents(docs, leaks.select("document"))


def _compute_shingle_frequencies(benchmark: DataFrame, shingle_words: int) -> DataFrame:
    """Return each item's hashed ``words`` and, in ``sharing``, the number of items containing each of its shingles."""

    def tokenize(batches: Batches) -> Batches:
        for batch in rebatch_by_bytes(batches):
            word_hashes, offsets = hash_words(batch["text"])
            yield pa.record_batch(
                {
                    "item_id": batch["item_id"],
                    "words": make_list_array(offsets, word_hashes.view(np.int64)),
                }
            )

    items = map_batches(
        benchmark.select(long_id("item_id"), sanitized_text()),
        tokenize,
        "item_id long, words array<long>",
    )
    items = materialize(
        items.filter("size(words) > 0")
        .distinct()
        .withColumn("number", F.monotonically_increasing_id())
    )
    starts = f"sequence(1, greatest(size(words) - {shingle_words} + 1, 1))"
    hashes = (
        f"transform({starts}, start -> xxhash64(slice(words, start, {shingle_words})))"
    )
    shingles = items.selectExpr(
        "number", f"posexplode({hashes}) AS (position, shingle)"
    )
    shingle_frequencies = shingles.groupBy("shingle").agg(
        F.count_distinct("number").alias("items")
    )
    frequencies_by_item = (
        salted_lookup_join(shingles, shingle_frequencies, ["shingle"], ["number"])
        .groupBy("number")
        .agg(
            F.expr("array_sort(collect_list(struct(position, items))).items AS sharing")
        )
    )
    return materialize(items.join(frequencies_by_item, "number"))


def _iter_item_blocks(items: DataFrame, block_bytes: int) -> Iterator[list[Item]]:
    """Fetch items to the driver one block at a time. Always yields at least one block, which may be empty."""
    block, estimated_bytes = [], 0
    for row in items.toLocalIterator():
        if estimated_bytes >= block_bytes:
            yield block
            block, estimated_bytes = [], 0
        weights = 1 / (1 + np.log(row.sharing))
        block.append(
            Item(
                row.item_id,
                np.array(row.words, np.int64).view(np.uint64),
                weights / weights.max(),
            )
        )
        estimated_bytes += (
            _INDEX_BYTES_PER_ITEM + block[-1].words.nbytes + weights.nbytes
        )
    yield block
