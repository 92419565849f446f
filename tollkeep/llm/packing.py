"""Pack pieces of tokenized documents into fixed-capacity sequences.

Only a histogram of piece lengths is collected to the driver. It is used to build one plan for the whole corpus, so
packing efficiency does not depend on cluster size. Each piece is then assigned a slot based on its rank among
pieces of the same length.
"""

import math
from collections import Counter
from collections.abc import Iterator, Sequence
from itertools import groupby

from pyspark.sql import DataFrame, Observation, Window
from pyspark.sql import functions as F

from tollkeep.llm.packing_plan import PackingPattern, plan_sequences
from tollkeep.runtime import create_small_dataframe, materialize, get_shuffle_partitions

_SLOT_SCHEMA = "length long, first_rank long, end_rank long, uses long, first_sequence long, first_offset long"


def pack_pieces(
    pieces_df: DataFrame, capacity: int, lane_tokens: int = 1 << 25
) -> DataFrame:
    """Assign each piece (``doc_id``, ``piece``, ``length``) a ``sequence_id`` and an ``offset``, leaving no gaps.

    Pieces whose lengths fill a sequence exactly are combined first, and the rest are packed by best fit. Pieces of
    equal length are assigned in a deterministic order, and each duplicate row gets its own slot. Null ids are
    allowed, but a length that is null or outside 1 to ``capacity`` raises ``ValueError``. Empty input returns no
    rows. Other columns are preserved, but existing ``sequence_id`` and ``offset`` columns are replaced.

    The pieces are shuffled once into balanced hash partitions (``lane``), one per task. The partition count is the
    larger of the shuffle partition count and one per ``lane_tokens`` tokens, so task size does not grow with the corpus.
    """
    spark = pieces_df.sparkSession
    valid_length = F.when(F.col("length").between(1, capacity), F.col("length"))
    observation = Observation()
    materialized_df = materialize(
        pieces_df.drop("sequence_id", "offset").observe(
            observation, F.sum(valid_length).alias("tokens")
        )
    )
    num_partitions = max(
        get_shuffle_partitions(spark),
        math.ceil((observation.get["tokens"] or 0) / lane_tokens),
    )
    keyed_df = materialized_df.select(
        F.struct("*").alias("row"),
        F.col("length").cast("long").alias("length"),
        F.pmod(F.xxhash64("doc_id", "piece"), F.lit(num_partitions))
        .cast("int")
        .alias("lane"),
    )
    counts_df = materialize(
        keyed_df.groupBy(valid_length.alias("length"), "lane").agg(
            F.count("*").alias("pieces")
        )
    )
    piece_counts = dict(counts_df.groupBy("length").sum("pieces").collect())
    if None in piece_counts:
        raise ValueError(
            f"{piece_counts[None]} pieces have no length from 1 to {capacity}"
        )
    slots_df = create_small_dataframe(
        spark, list(_assign_slots(plan_sequences(piece_counts, capacity))), _SLOT_SCHEMA
    )
    return (
        _rank_within_length(keyed_df, counts_df, num_partitions)
        .join(F.broadcast(slots_df), "length")
        .filter("first_rank <= rank AND rank < end_rank")
        .selectExpr(
            "row.*",
            "first_sequence + (rank - first_rank) DIV uses AS sequence_id",
            "first_offset + (rank - first_rank) % uses * length AS offset",
        )
    )


def assemble_sequences(packed_df: DataFrame) -> DataFrame:
    """Aggregate packed pieces into one row per ``sequence_id``, with concatenated ``ids`` and ``pieces`` metadata."""
    sorted_parts = F.array_sort(
        F.collect_list(F.struct("offset", "length", "doc_id", "piece", "ids"))
    )
    return (
        packed_df.groupBy("sequence_id")
        .agg(sorted_parts.alias("parts"))
        .selectExpr(
            "sequence_id",
            "aggregate(parts, X'', (ids, part) -> concat(ids, part.ids)) AS ids",
            "transform(parts, part -> struct(part.doc_id, part.piece, part.offset, part.length)) AS pieces",
        )
    )


def _rank_within_length(
    keyed_df: DataFrame, counts_df: DataFrame, num_partitions: int
) -> DataFrame:
    """Compute each piece's global ``rank`` among pieces of the same length, in parallel across partitions.

    Each running count starts from a sentinel row holding the number of such pieces in earlier partitions. The
    sentinel rows are shuffled together with the pieces, which avoids a join or broadcast.
    """
    partition_offset = F.sum("pieces").over(
        Window.partitionBy("length").orderBy("lane")
    ) - F.col("pieces")
    is_piece = F.col("row").isNotNull()
    rank_window = Window.partitionBy("lane", "length").orderBy(
        is_piece, "row.doc_id", "row.piece"
    )
    return (
        keyed_df.withColumn("pieces", F.lit(1))
        .unionByName(
            counts_df.withColumn("pieces", partition_offset), allowMissingColumns=True
        )
        .repartitionById(num_partitions, "lane")
        .withColumn(
            "rank",
            F.sum("pieces").over(rank_window.rowsBetween(Window.unboundedPreceding, 0))
            - 1,
        )
        .filter(is_piece)
    )


def _assign_slots(patterns: Sequence[PackingPattern]) -> Iterator[tuple[int, ...]]:
    """Yield a slot row for each length in each pattern, allocating the next range of ranks for that length."""
    next_rank, sequence_id = Counter(), 0
    for lengths, repeats in patterns:
        offset = 0
        for length, group in groupby(lengths):
            count = len(list(group))
            yield length, next_rank[length], next_rank[
                length
            ] + count * repeats, count, sequence_id, offset
            next_rank[length] += count * repeats
            offset += count * length
        sequence_id += repeats
