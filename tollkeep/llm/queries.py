"""Predefined corpus queries. Each takes ``(spark, data_dir)`` and applies one operator to a whole table.

``data_dir`` contains ``documents``, ``labels``, ``benchmark``, ``pages`` and ``embeddings``, each as ``<name>.parquet``.
"""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tollkeep.llm.credential_parts import KINDS, STRONG_DETECTORS
from tollkeep.llm.decontamination import build_contamination_report, find_leaks
from tollkeep.llm.frames import salted_lookup_join
from tollkeep.llm.language import fit_profiles, identify_languages
from tollkeep.llm.lm_scoring import score_documents, train_language_model
from tollkeep.llm.neighbours import nearest_neighbours
from tollkeep.llm.packing import pack_pieces
from tollkeep.llm.secret_scan import scan_secrets
from tollkeep.llm.simhash import cluster_near_duplicates
from tollkeep.llm.tokenizing import tokenize_pieces
from tollkeep.llm.toxicity import SeverityModel, fit_severity_model, score_severity
from tollkeep.llm.url_filter import classify_urls
from tollkeep.llm.urls import ALLOW, BLOCK, Rule
from tollkeep.llm.warc import read_warc, write_warc
from tollkeep.runtime import make_unique_path, materialize

SEQUENCE_TOKENS = 2048
TOKENIZER_FILE = "word_bpe_49k.json"
END_ID = 0
SIMHASH_SHINGLE_WORDS = 4
SIMHASH_MAX_DISTANCE = 4
# Minimum marker word counts for a toxic example to be graded moderate and severe, respectively.
SEVERITY_STEPS = (3, 10)
URL_RULES = (
    Rule(ALLOW, "com", "/"),
    Rule(BLOCK, "example.com", "/en/"),
    Rule(ALLOW, "www.example.com", "/en/"),
    Rule(BLOCK, "net", "/es/"),
    Rule(BLOCK, "net", "/fr/"),
)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the named Parquet table from ``data_dir``."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def train_severity_model(
    spark: SparkSession, docs_df: DataFrame, data_dir: str
) -> SeverityModel:
    """Train a model with four severity grades, from clean to severe, on the binary ``toxic`` labels in ``data_dir``."""
    labels_df = read_table(spark, data_dir, "labels").selectExpr(
        "doc_id", "toxic AS grade"
    )
    return fit_severity_model(docs_df, labels_df, marker_steps=SEVERITY_STEPS)


def tokenize_with_checksums(docs_df: DataFrame) -> DataFrame:
    """Tokenize documents into checksummed pieces that fit a sequence, using the tokenizer in ``$TOKENIZER_DIR``."""
    tokenizer_path = os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    return tokenize_pieces(docs_df, tokenizer_path, SEQUENCE_TOKENS, END_ID).withColumn(
        "ids_crc32", F.crc32("ids")
    )


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the ten nearest neighbours of each embedding whose id is divisible by 100."""
    embeddings_df = read_table(spark, data_dir, "embeddings")
    return nearest_neighbours(
        embeddings_df, embeddings_df.filter("vec_id % 100 = 0"), k=10
    )


def toxicity_grades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's expected severity and whether it is rejected."""
    docs_df = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return score_severity(docs_df, train_severity_model(spark, docs_df, data_dir)).drop(
        "text"
    )


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each document contains a benchmark item, and at what position."""
    docs_df = read_table(spark, data_dir, "documents")
    return build_contamination_report(
        docs_df, find_leaks(docs_df, read_table(spark, data_dir, "benchmark"))
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack all document pieces into sequences, replacing their token ids with a checksum."""
    pieces_df = tokenize_with_checksums(read_table(spark, data_dir, "documents"))
    return pack_pieces(pieces_df.drop("ids"), SEQUENCE_TOKENS)


def page_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identify the language of each page, using text profiles fitted on all documents."""
    profiles = fit_profiles(read_table(spark, data_dir, "documents"))
    return identify_languages(read_table(spark, data_dir, "pages"), profiles)


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page's URL by rule, falling back to the labels of pages with similar URLs.

    A page is labelled unwanted if symbols typical of spam make up more than 10% of its HTML. Pages with null or
    empty HTML are unlabelled.
    """
    char_count = F.length("html")
    symbol_count = char_count - F.length(F.regexp_replace("html", "[!#$%&*|]+", ""))
    is_unwanted = F.try_divide(symbol_count, char_count) > 0.1
    pages_df = read_table(spark, data_dir, "pages").select(
        "page_id", "url", is_unwanted.alias("unwanted")
    )
    return classify_urls(pages_df, URL_RULES)


def simhash_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and near-duplicate cluster."""
    docs_df = read_table(spark, data_dir, "documents")
    return cluster_near_duplicates(docs_df, SIMHASH_SHINGLE_WORDS, SIMHASH_MAX_DISTANCE)


def warc_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to WARC files and read back their metadata, resolving revisit records to their responses."""
    archive_dir = make_unique_path(spark, "archive")
    write_warc(read_table(spark, data_dir, "pages"), archive_dir)
    records_df = materialize(
        read_warc(spark, archive_dir).selectExpr(
            "page_id",
            "record_type",
            "coalesce(refers_to, record_id) AS response_id",
            "substring_index(payload_digest, ':', -1) AS payload_digest",
            "bigint(length(payload)) AS stored_bytes",
        )
    )
    responses_df = records_df.filter("record_type = 'response'").selectExpr(
        "response_id", "page_id AS response_page", "stored_bytes AS payload_bytes"
    )
    return salted_lookup_join(
        records_df, responses_df, ["response_id"], ["page_id"], "left"
    ).selectExpr(
        "page_id",
        "payload_bytes",
        "payload_digest",
        "record_type",
        "IF(record_type = 'revisit', response_page, NULL) AS refers_to",
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score all documents with a language model trained on a 90% split. Rows with a null id are held out."""
    docs_df = read_table(spark, data_dir, "documents")
    is_held_out = F.expr("coalesce(crc32(string(doc_id)) % 10 = 0, true)")
    model = train_language_model(docs_df.filter(~is_held_out))
    train_tokens = F.lit(model.tokens).cast("long").alias("train_tokens")
    return score_documents(docs_df, model).select(
        "doc_id",
        is_held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        train_tokens,
        "base_score",
        "score",
    )


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's secret scan findings, with counts and a digest of the strong findings.

    A strong finding spans its whole match, so an assignment's span starts at the variable name. A weak finding
    spans only its value.
    """
    strong_kinds = [detector.kind for detector in STRONG_DETECTORS]

    def filter_findings(*kinds: str) -> Column:
        return F.filter("findings", lambda finding: finding["kind"].isin(*kinds))

    def to_span(finding: Column) -> Column:
        kind = finding["kind"]
        start = F.when(kind.isin(*strong_kinds), finding["match_start"]).otherwise(
            finding["start"]
        )
        rank = F.array_position(F.lit(list(KINDS)), kind)
        return F.struct(
            start.alias("start"),
            rank.alias("rank"),
            kind.alias("kind"),
            finding["end"].alias("end"),
        )

    def format_spans(findings: Column) -> Column:
        spans = F.sort_array(F.transform(findings, to_span))
        return F.array_join(
            F.transform(
                spans,
                lambda span: F.concat_ws(":", span["kind"], span["start"], span["end"]),
            ),
            ",",
        )

    return scan_secrets(
        read_table(spark, data_dir, "documents").select("doc_id", "text")
    ).select(
        "doc_id",
        *(
            F.size(filter_findings(kind)).cast("long").alias(f"n_{kind}")
            for kind in strong_kinds
        ),
        F.sha2(format_spans(filter_findings(*strong_kinds)), 256).alias("base_sha256"),
        format_spans(F.col("findings")).alias("spans"),
        F.expr(
            "bigint(coalesce(array_max(findings.credential) + 1, 0)) AS n_linked_credentials"
        ),
    )
