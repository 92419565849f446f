"""Language identification for web pages, combining four signals with Bayes' rule.

    P(language | page) = P(text | language) * P(declared | language) * P(language | suffix, domain, host) / Z

Z is the normalising constant. The text likelihood comes from character trigrams of labelled documents. The other
factors are estimated from the pages themselves by aggregating their text-only language probabilities (soft votes):
how often each declaration co-occurs with each language, and the language distribution per public suffix, domain
and host, each smoothed towards its parent level. The estimates are leave-one-out: they exclude the page's own vote.
"""

from collections import defaultdict
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tollkeep.llm.frames import long_id, salted_lookup_join, sanitized_text
from tollkeep.llm.markup import extract_declared_language, extract_visible_text
from tollkeep.llm.tasks import (
    Batches,
    rebatch_by_bytes,
    make_list_array,
    map_batches,
    segment_sums,
)
from tollkeep.llm.urls import (
    extract_registered_domain,
    extract_host,
    extract_public_suffix,
)
from tollkeep.llm.words import RaggedArray, casefold_code_points
from tollkeep.operators.joins import broadcast_or_salted_join
from tollkeep.runtime import materialize

UNDETERMINED = "und"

_BUCKET_BITS = 16
_NGRAM_SIZE = 3
_NGRAM_HASH_MULTIPLIERS = np.array([0x9E3779B1, 0x85EBCA77, 0xC2B2AE3D], np.uint32)
_UNSEEN_PROBABILITY_MASS = 0.01


@dataclass(frozen=True)
class LanguageProfiles:
    """Log-probabilities of hashed character trigrams for each of ``languages``, sorted in ascending order."""

    languages: Sequence[str]
    log_probabilities: np.ndarray

    def log_likelihoods(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return a row of log-likelihoods per text, and a mask of the texts that contain letters.

        Each character appears in three trigrams, so the sums are divided by three.
        """
        trigrams, offsets = _hash_trigrams(texts)
        sums = [
            segment_sums(profile.take(trigrams), offsets)
            for profile in self.log_probabilities
        ]
        return np.column_stack(sums) / _NGRAM_SIZE, np.diff(offsets) > 0


def fit_profiles(docs: DataFrame, max_languages: int = 256) -> LanguageProfiles:
    """Fit trigram profiles on all ``docs`` (``text``, ``lang``), ignoring rows without a language code or letters.

    To bound the model size, raises ``ValueError`` if there are more than ``max_languages`` language codes.
    If there are none, the profiles classify every page as ``und``.
    """
    lang_code = F.regexp_extract(
        F.lower(F.col("lang").cast("string")), r"^\s*([a-z]{2,3})(?![a-z])", 1
    )
    labelled = docs.select(lang_code.alias("lang"), sanitized_text()).filter(
        "lang <> ''"
    )
    if (n_languages := labelled.select("lang").distinct().count()) > max_languages:
        raise ValueError(
            f"The documents have {n_languages} language codes, over max_languages"
        )

    def count_trigrams(batches: Batches) -> Batches:
        totals = defaultdict(lambda: np.zeros(1 << _BUCKET_BITS, np.int64))
        for batch in rebatch_by_bytes(batches):
            for language in batch["lang"].unique():
                trigrams = _hash_trigrams(
                    batch["text"].filter(pc.equal(batch["lang"], language))
                ).values
                totals[language.as_py()] += np.bincount(
                    trigrams, minlength=1 << _BUCKET_BITS
                )
        for language, counts in totals.items():
            trigrams = np.flatnonzero(counts)
            yield pa.record_batch(
                {
                    "lang": pa.repeat(language, len(trigrams)),
                    "gram": trigrams,
                    "n": counts[trigrams],
                }
            )

    partial_counts = map_batches(
        labelled, count_trigrams, "lang string, gram long, n long"
    )
    table = partial_counts.groupBy("lang", "gram").agg(F.sum("n").alias("n")).toArrow()
    languages = sorted(table["lang"].unique().to_pylist()) or [UNDETERMINED]
    counts = np.zeros((len(languages), 1 << _BUCKET_BITS), np.float32)
    counts[
        pc.index_in(table["lang"], pa.array(languages)).to_numpy(),
        table["gram"].to_numpy(),
    ] = table["n"].to_numpy()
    probs = counts / counts.sum(axis=1, keepdims=True).clip(min=1)
    return LanguageProfiles(
        languages,
        np.log(
            (1 - _UNSEEN_PROBABILITY_MASS) * probs
            + _UNSEEN_PROBABILITY_MASS / probs.shape[1]
        ),
    )


def identify_languages(
    pages: DataFrame,
    profiles: LanguageProfiles,
    smoothing: float = 5.0,
    declaration_trust: float = 0.9,
) -> DataFrame:
    """Identify the language of every row of ``pages`` (``page_id``, ``url``, ``html``), using its full text.

    Returns ``page_id``, ``host``, ``declared``, ``text_language`` (the text-only prediction), ``language`` and its
    posterior as ``confidence``. A page whose HTML is null or has no words gets a null ``text_language`` and is
    classified from the other signals. Pages without a URL share the empty host. Ties resolve to the first language
    code. Null ids and duplicate rows are preserved, and each row contributes a vote. Empty input produces empty
    output. Other columns are ignored.

    Args:
        smoothing: The pseudo-count, in pages, given to the next broader estimate.
        declaration_trust: The prior probability that a declared language is correct.
    """
    n_languages = len(profiles.languages)
    lang_codes = F.array(*map(F.lit, profiles.languages))
    page_scores = materialize(_score_pages(pages, profiles))

    def sum_votes(
        df: DataFrame, keys: Sequence[str], votes_col: str, output_col: str
    ) -> DataFrame:
        sums = [
            F.coalesce(F.sum(F.col(votes_col)[index]), F.lit(0.0))
            for index in range(n_languages)
        ]
        return df.groupBy(*keys).agg(F.array(*sums).alias(output_col))

    hosts = sum_votes(page_scores, ["host"], "vote", "by_host")
    hosts = materialize(
        hosts.withColumns(
            {
                "domain": extract_registered_domain(F.col("host")),
                "suffix": extract_public_suffix(F.col("host")),
            }
        )
    )
    priors = salted_lookup_join(
        hosts,
        sum_votes(hosts, ["domain"], "by_host", "by_domain"),
        ["domain"],
        ["host"],
    )
    priors = broadcast_or_salted_join(
        priors,
        sum_votes(hosts, ["suffix"], "by_host", "by_suffix"),
        ["suffix"],
        ["host"],
    )
    declarations = materialize(
        sum_votes(page_scores, ["declared"], "vote", "by_declaration")
    )
    flagged = declarations.withColumn("is_declared", F.col("declared").isNotNull())
    totals = defaultdict(
        lambda: [0.0] * n_languages,
        sum_votes(flagged, ["is_declared"], "by_declaration", "n").collect(),
    )
    joined = salted_lookup_join(page_scores, priors, ["host"], ["page_id"])
    joined = broadcast_or_salted_join(joined, declarations, ["declared"], ["page_id"])

    def exclude_own_vote(votes: Column) -> Column:
        return F.zip_with(
            votes,
            "vote",
            lambda total, own_vote: F.greatest(total - own_vote, F.lit(0.0)),
        )

    joined = joined.withColumn(
        "prior", F.array_repeat(F.lit(1 / n_languages), n_languages)
    )
    global_votes = F.lit(np.add(totals[True], totals[False]).tolist())
    for votes in (
        global_votes,
        F.col("by_suffix"),
        F.col("by_domain"),
        F.col("by_host"),
    ):
        smoothed_votes = F.zip_with(
            exclude_own_vote(votes),
            "prior",
            lambda count, prior: count + smoothing * prior,
        )
        joined = _normalise_array(joined.withColumn("prior", smoothed_votes), "prior")

    def compute_log_posterior(code: Column, index: Column) -> Column:
        declaration_prior = F.when(
            code == F.col("declared"), declaration_trust
        ).otherwise((1 - declaration_trust) / n_languages)
        likelihood = (F.col("agreeing")[index] + smoothing * declaration_prior) / (
            F.col("declaring")[index] + smoothing
        )
        declaration_log_likelihood = F.when(
            F.col("declared").isNotNull(), F.log(likelihood)
        ).otherwise(0.0)
        return (
            F.col("text_fit")[index]
            + declaration_log_likelihood
            + F.log(F.col("prior")[index])
        )

    counts = {
        "agreeing": exclude_own_vote(F.col("by_declaration")),
        "declaring": exclude_own_vote(F.lit(totals[True])),
    }
    scored = joined.withColumns(counts).withColumn(
        "fit", F.transform(lang_codes, compute_log_posterior)
    )
    scored = scored.withColumn("best", F.array_max("fit"))

    def get_top_language(scores_col: str) -> Column:
        return F.get(
            lang_codes,
            F.array_position(scores_col, F.array_max(scores_col)).cast("int") - 1,
        )

    normaliser = F.aggregate(
        "fit", F.lit(0.0), lambda acc, score: acc + F.exp(score - F.col("best"))
    )
    return scored.select(
        "page_id",
        "host",
        "declared",
        F.when(F.array_max("vote") > 0, get_top_language("text_fit")).alias(
            "text_language"
        ),
        get_top_language("fit").alias("language"),
        (1 / normaliser).alias("confidence"),
    )


def _score_pages(pages: DataFrame, profiles: LanguageProfiles) -> DataFrame:
    """Return each page's host, declared language, text log-likelihoods and their softmax as ``vote``."""
    broadcast_profiles = pages.sparkSession.sparkContext.broadcast(profiles)

    def score_partition(batches: Batches) -> Batches:
        for batch in rebatch_by_bytes(batches):
            log_likelihoods, has_letters = broadcast_profiles.value.log_likelihoods(
                extract_visible_text(batch["text"])
            )
            relative_likelihoods = np.exp(
                log_likelihoods - log_likelihoods.max(axis=1, keepdims=True)
            )
            votes = (
                relative_likelihoods
                / relative_likelihoods.sum(axis=1, keepdims=True)
                * has_letters[:, None]
            )
            offsets = np.arange(len(batch) + 1) * log_likelihoods.shape[1]
            yield pa.record_batch(
                {
                    "page_id": batch["page_id"],
                    "host": batch["host"],
                    "declared": extract_declared_language(batch["text"]),
                    "text_fit": make_list_array(offsets, log_likelihoods.ravel()),
                    "vote": make_list_array(offsets, votes.ravel()),
                }
            )

    inputs = pages.select(
        long_id("page_id"),
        extract_host(F.col("url").cast("string")).alias("host"),
        sanitized_text("html"),
    )
    schema = "page_id long, host string, declared string, text_fit array<double>, vote array<double>"
    return map_batches(inputs, score_partition, schema)


def _normalise_array(df: DataFrame, array_col: str) -> DataFrame:
    with_total = df.withColumn(
        "total", F.aggregate(array_col, F.lit(0.0), lambda acc, x: acc + x)
    )
    return with_total.withColumn(
        array_col, F.transform(array_col, lambda x: x / F.col("total"))
    )


def _hash_trigrams(texts: pa.Array) -> RaggedArray:
    """Hash the trigram centred on each letter. Digits carry no language signal and are treated as whitespace."""
    code_points, offsets = casefold_code_points(texts)
    code_points *= code_points > ord("9")
    prev_mult, centre_mult, next_mult = _NGRAM_HASH_MULTIPLIERS
    hashes = (
        np.roll(code_points, 1) * prev_mult
        + code_points * centre_mult
        + np.roll(code_points, -1) * next_mult
    )
    letter_idx = np.flatnonzero(code_points != 0)
    return RaggedArray(
        (hashes.take(letter_idx) >> (32 - _BUCKET_BITS)).astype(np.intp),
        np.searchsorted(letter_idx, offsets),
    )
