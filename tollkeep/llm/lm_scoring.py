"""Document scoring with a log-bilinear language model and a smoothed unigram baseline.

Texts are tokenised on ASCII whitespace, with A-Z lower-cased and one end token appended. The network has embeddings
for the most frequent words. All other words are hashed into groups, each with its own embeddings, and a group's
probability is divided among its words in proportion to their smoothed counts. Both models are therefore normalised
over all training tokens plus the unknown tokens: one in the baseline, and one per group in the network.

Counting and training use all training documents. Each task trains a replica of the network on its partition, and
the replicas' parameters are averaged. The counts stay in a DataFrame; only a bounded head of the most frequent
words is broadcast to the executors, and exact counts for the other words are looked up with a join.

A null or empty text produces only the end token. Null ids and duplicate rows are scored like any other row, and
each duplicate counts in training. With no training rows, every token is unknown. Empty input produces empty output.
Columns other than ``doc_id`` and ``text`` are ignored.
"""

import math
import zlib
from dataclasses import dataclass, replace
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tollkeep.llm.frames import long_id, salted_lookup_join, sanitized_text
from tollkeep.llm.log_bilinear import END, ContrastiveTrainer, LogBilinear
from tollkeep.llm.tasks import (
    Batches,
    rebatch_by_bytes,
    make_list_array,
    map_batches,
    segment_sums,
)
from tollkeep.runtime import materialize

RARE_TOKEN_ID = END + 1
SMOOTHING = 0.1

_PARTIAL_SCORE_SCHEMA = "doc_id long, n_tokens long, n_rare long, network double, own_logs double, rare_logs double, tail array<string>"
_FIRST_WORD_ID = RARE_TOKEN_ID + 1
_END_TOKEN_TEXT = ""
_MAX_HEAD_WORD_BYTES = 64
_MIN_NETWORK_COUNT = 5
_PARAMETERS_PER_ROW = 2048
_TOKEN_BATCH_SIZE = 1 << 17
# Each stage trains on a range of 16 document hash buckets. A short first stage aligns the replicas early.
_STAGE_BOUNDARIES = (0, 3, 16)


@dataclass(frozen=True)
class LanguageModel:
    """A trained network and the token counts of its training corpus.

    Attributes:
        counts: Every training ``word`` with its count ``n``. The end token is stored as the empty string.
        head: The most frequent words of ``counts``, by descending count. The network's vocabulary is a prefix of it.
        texts: The number of training documents, which equals the count of the end token.
        tokens: The number of training tokens.
        distinct: The number of distinct training tokens.
        groups: The number of hash groups for out-of-vocabulary words. The first uses ``RARE_TOKEN_ID``; the rest
            use the highest token ids.
    """

    network: LogBilinear
    counts: DataFrame
    head: pa.RecordBatch
    texts: int
    tokens: int
    distinct: int
    groups: int

    @property
    def total_mass(self) -> float:
        """The sum of the smoothed counts of all training tokens and the unknown token."""
        return self.tokens + SMOOTHING * (self.distinct + 1)


def train_language_model(
    docs: DataFrame,
    *,
    network_words: int = 16_384,
    word_groups: int = 4096,
    context: int = 3,
    dimension: int = 16,
    learning_rate: float = 0.15,
    head_words: int = 500_000,
) -> LanguageModel:
    """Count the tokens of all ``docs`` and train the network for one epoch.

    Args:
        network_words: The maximum number of words with their own embeddings.
        word_groups: The maximum number of hash groups for out-of-vocabulary words. Up to this limit, there is one
            group, plus one for each such word that is frequent enough to train on.
        context: The number of preceding tokens used to predict the next.
        dimension: The embedding dimension, which must be even.
        head_words: The maximum number of word counts to broadcast. Does not affect the baseline score.
    """
    if context < 1 or word_groups < 1 or dimension < 2 or dimension % 2:
        raise ValueError(
            "context and word_groups must be positive, and dimension positive and even"
        )
    texts = docs.select(long_id(), sanitized_text())
    partial_counts = map_batches(
        texts.select("text"), _count_tokens, "word string, n long"
    )
    counts = materialize(partial_counts.groupBy("word").agg(F.sum("n").alias("n")))
    end_count = F.sum(F.when(F.col("word") == _END_TOKEN_TEXT, F.col("n")))
    is_word = F.col("word") != _END_TOKEN_TEXT
    totals = counts.agg(
        end_count,
        F.sum("n"),
        F.count("*"),
        F.count_if(is_word & (F.col("n") >= _MIN_NETWORK_COUNT)),
    )
    n_texts, n_tokens, n_distinct, n_frequent = (value or 0 for value in totals.first())
    head = _collect_top_words(counts, max(head_words, network_words))

    vocab_counts = head["n"].to_numpy()[:network_words]
    vocab_counts = vocab_counts[vocab_counts >= _MIN_NETWORK_COUNT]
    vocab = head["word"].take(np.arange(len(vocab_counts)))
    n_groups = min(word_groups, 1 + n_frequent - len(vocab_counts))
    group_masses = _compute_group_masses(
        counts.filter(is_word), vocab, vocab_counts, n_groups
    )
    masses = np.concatenate(
        [
            [n_texts + SMOOTHING],
            group_masses[:1],
            vocab_counts + SMOOTHING,
            group_masses[1:],
        ]
    )
    network = LogBilinear.untrained(masses, context, dimension)
    doc_bucket = F.pmod(F.xxhash64("doc_id"), F.lit(_STAGE_BOUNDARIES[-1]))
    for low, high in pairwise(_STAGE_BOUNDARIES):
        stage_texts = texts.filter(doc_bucket.between(low, high - 1)).select("text")
        network = _train_and_average(
            stage_texts, network, vocab, n_groups, learning_rate, seed=low
        )
    return LanguageModel(network, counts, head, n_texts, n_tokens, n_distinct, n_groups)


def score_documents(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Return ``doc_id``, ``n_tokens``, ``n_known``, ``base_score`` and ``score`` for each row.

    The scores are the log10 probabilities of the full text under the unigram baseline and the network, respectively.
    """
    broadcast_model = docs.sparkSession.sparkContext.broadcast(
        (model.network, model.head, model.groups)
    )

    def score_partition(batches: Batches) -> Batches:
        return (
            _score_batch(batch, *broadcast_model.value)
            for batch in rebatch_by_bytes(batches, 8 << 20)
        )

    partial_scores = map_batches(
        docs.select(long_id(), sanitized_text()), score_partition, _PARTIAL_SCORE_SCHEMA
    )
    indexed = materialize(
        partial_scores.withColumns(
            {"row": F.monotonically_increasing_id(), "n_tail": F.size("tail")}
        )
    )

    tail_words = indexed.select("row", F.explode("tail").alias("word"))
    log_gain = F.sum(F.log10(1 + F.col("n") / SMOOTHING)).alias("gain")
    tail_stats = (
        salted_lookup_join(tail_words, model.counts, ["word"], ["row"])
        .groupBy("row")
        .agg(log_gain, F.count("*").alias("found"))
    )

    log_total = math.log10(model.total_mass)
    log_end = math.log10(model.texts + SMOOTHING)
    log_network_total = math.log10(model.total_mass + SMOOTHING * (model.groups - 1))
    rare_log_counts = (
        F.col("rare_logs")
        + F.col("n_tail") * math.log10(SMOOTHING)
        + F.expr("coalesce(gain, 0)")
    )
    return indexed.join(tail_stats, "row", "left").select(
        "doc_id",
        "n_tokens",
        (F.expr("n_tokens - n_tail + coalesce(found, 0)") - int(not model.texts)).alias(
            "n_known"
        ),
        (
            F.col("own_logs")
            + rare_log_counts
            + log_end
            - F.col("n_tokens") * log_total
        ).alias("base_score"),
        (
            F.col("network") + rare_log_counts - F.col("n_rare") * log_network_total
        ).alias("score"),
    )


def _split_texts(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Tokenise the texts into a flat array of words and per-text offsets."""
    word_lists = pc.ascii_split_whitespace(pc.ascii_lower(texts))
    words = word_lists.flatten()
    offsets = word_lists.offsets.to_numpy().astype(np.int64)
    nonempty = pc.binary_length(words).to_numpy() > 0
    return (
        words if nonempty.all() else words.filter(nonempty)
    ), offsets - np.searchsorted(np.flatnonzero(~nonempty), offsets)


def _count_tokens(batches: Batches) -> Batches:
    for batch in rebatch_by_bytes(batches, 24 << 20):
        word_counts = pc.value_counts(_split_texts(batch["text"])[0])
        yield pa.record_batch(
            {"word": word_counts.field("values"), "n": word_counts.field("counts")}
        )
        yield pa.record_batch({"word": [_END_TOKEN_TEXT], "n": [len(batch)]})


def _collect_top_words(counts: DataFrame, limit: int) -> pa.RecordBatch:
    """Collect up to ``limit`` of the most frequent short words, choosing the cutoff from a log2 count histogram."""
    short_words = counts.filter(F.octet_length("word").between(1, _MAX_HEAD_WORD_BYTES))
    bit_length = F.length(F.bin("n"))
    min_bits, running_total = 0, 0
    for n_bits, n_words in sorted(
        short_words.groupBy(bit_length).count().collect(), reverse=True
    ):
        if (running_total := running_total + n_words) > limit:
            min_bits = n_bits + 1
            break
    head = (
        short_words.filter(bit_length >= min_bits)
        .toArrow()
        .sort_by([("n", "descending"), ("word", "ascending")])
    )
    return pa.record_batch(
        {name: head[name].combine_chunks() for name in ("word", "n")}
    )


def _compute_group_masses(
    counts: DataFrame, vocab: pa.Array, vocab_counts: np.ndarray, n_groups: int
) -> np.ndarray:
    """Sum the smoothed counts per hash group, including its unknown token and excluding in-vocabulary words."""
    vocab_groups = _hash_to_groups(vocab, n_groups)
    token_counts = -np.bincount(vocab_groups, vocab_counts, n_groups)
    distinct_counts = -np.bincount(vocab_groups, minlength=n_groups)
    for group, n_tokens, n_words in (
        counts.groupBy(F.crc32("word") % n_groups)
        .agg(F.sum("n"), F.count("*"))
        .collect()
    ):
        token_counts[group] += n_tokens
        distinct_counts[group] += n_words
    return token_counts + SMOOTHING * (distinct_counts + 1)


def _hash_to_groups(words: pa.Array, n_groups: int) -> np.ndarray:
    encoded = words.cast(pa.binary()).dictionary_encode()
    hashes = np.fromiter(
        map(zlib.crc32, encoded.dictionary.to_numpy(zero_copy_only=False)), np.int64
    )
    return (hashes % n_groups).take(encoded.indices.to_numpy())


def _encode_tokens(
    words: pa.Array,
    ranks: np.ndarray,
    offsets: np.ndarray,
    network: LogBilinear,
    n_groups: int,
) -> np.ndarray:
    """Map words to token ids using their ranks in the head (-1 if absent), and append ``END`` to each text."""
    token_ids = ranks + _FIRST_WORD_ID
    last_word_id = len(network.unigram) - n_groups
    oov_idx = np.flatnonzero((ranks < 0) | (token_ids > last_word_id))
    group_ids = _hash_to_groups(words.take(oov_idx), n_groups)
    token_ids[oov_idx] = np.where(
        group_ids > 0, last_word_id + group_ids, RARE_TOKEN_ID
    )
    return np.insert(token_ids, offsets[1:], END)


def _lookup_ranks(words: pa.Array, vocab: pa.Array) -> np.ndarray:
    return pc.index_in(words, vocab).fill_null(-1).to_numpy()


def _train_and_average(
    texts: DataFrame,
    initial_network: LogBilinear,
    vocab: pa.Array,
    n_groups: int,
    learning_rate: float,
    seed: int,
) -> LogBilinear:
    """Train one replica of the network per partition, and average their parameters weighted by token count."""
    broadcast_model = texts.sparkSession.sparkContext.broadcast(
        (initial_network, vocab)
    )

    def train_partition(batches: Batches) -> Batches:
        trainer, n_tokens = None, 0
        for batch in rebatch_by_bytes(batches, 4 << 20):
            network, local_vocab = broadcast_model.value
            trainer = trainer or ContrastiveTrainer(
                network, learning_rate, [seed, TaskContext.get().partitionId()]
            )
            words, offsets = _split_texts(batch["text"])
            trainer.learn(
                _encode_tokens(
                    words, _lookup_ranks(words, local_vocab), offsets, network, n_groups
                )
            )
            n_tokens += len(words) + len(batch)
        if trainer:
            params = trainer.model.parameters
            offsets = np.append(
                np.arange(0, len(params), _PARAMETERS_PER_ROW), len(params)
            )
            weights = np.full(len(offsets) - 1, float(n_tokens))
            yield pa.record_batch(
                {
                    "start": offsets[:-1],
                    "values": make_list_array(offsets, params),
                    "weight": weights,
                }
            )

    replicas = map_batches(
        texts, train_partition, "start long, values array<float>, weight double"
    )
    mean = Summarizer.mean(array_to_vector(F.col("values")), F.col("weight"))
    averaged = (
        replicas.repartition("start")
        .groupBy("start")
        .agg(vector_to_array(mean, "float32").alias("values"))
    )
    params = averaged.toArrow().sort_by("start")["values"]
    broadcast_model.destroy()
    return (
        replace(initial_network, parameters=pc.list_flatten(params).to_numpy())
        if len(params)
        else initial_network
    )


def _score_batch(
    batch: pa.RecordBatch, network: LogBilinear, head: pa.RecordBatch, n_groups: int
) -> pa.RecordBatch:
    """Compute each text's partial scores, without the counts of its ``tail`` (the words outside the head).

    ``network`` is the log10 probability of the text's tokens, with each group token's probability divided by its
    unigram probability. ``own_logs`` and ``rare_logs`` sum the log10 smoothed counts of the in-vocabulary words and
    the remaining head words, respectively.
    """
    words, offsets = _split_texts(batch["text"])
    ranks = _lookup_ranks(words, head["word"])
    tokens = _encode_tokens(words, ranks, offsets, network, n_groups)
    histories = network.histories(tokens)
    chunks = [
        slice(start, start + _TOKEN_BATCH_SIZE)
        for start in range(0, len(tokens), _TOKEN_BATCH_SIZE)
    ]
    log_probs = np.concatenate(
        [network.log_probabilities(histories[chunk], tokens[chunk]) for chunk in chunks]
    )

    word_ids = tokens[tokens != END]
    is_rare = (word_ids == RARE_TOKEN_ID) | (word_ids > len(network.unigram) - n_groups)
    n_rare = segment_sums(is_rare, offsets)
    group_log_probs = segment_sums(
        np.log(network.unigram).take(word_ids) * is_rare, offsets
    )
    network_scores = (
        segment_sums(log_probs, offsets + np.arange(len(offsets))) - group_log_probs
    )
    log_counts = np.append(np.log10(head["n"].to_numpy() + SMOOTHING), 0).take(ranks)
    tail_idx = np.flatnonzero(ranks < 0)
    return pa.record_batch(
        {
            "doc_id": batch["doc_id"],
            "n_tokens": np.diff(offsets) + 1,
            "n_rare": n_rare.astype(np.int64),
            "network": network_scores / math.log(10),
            "own_logs": segment_sums(log_counts * ~is_rare, offsets),
            "rare_logs": segment_sums(log_counts * is_rare, offsets),
            "tail": make_list_array(
                np.searchsorted(tail_idx, offsets), words.take(tail_idx)
            ),
        }
    )
