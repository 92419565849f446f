"""Convert raw documents into packed training sequences.

The pipeline filters toxic documents, removes near-duplicates, drops documents that contain benchmark items,
redacts credentials, and then tokenizes and packs the remaining text. Each stage is a function of
``(spark, docs, sf_dir)``, where ``sf_dir`` is the directory containing ``documents``, ``labels`` and ``benchmark``.

Every stage except the last preserves its input columns, regardless of their names. Text is never truncated, and
empty input produces empty output.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession

from tollkeep.llm import queries
from tollkeep.llm.decontamination import drop_contaminated, find_leaks
from tollkeep.llm.packing import pack_pieces
from tollkeep.llm.secret_scan import redact_secrets
from tollkeep.llm.simhash import drop_near_duplicates
from tollkeep.llm.toxicity import drop_toxic
from tollkeep.runtime import materialize


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop rows that are more likely toxic than clean. Null or empty text is treated as having no toxic words."""
    return drop_toxic(docs, queries.train_severity_model(spark, docs, sf_dir))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the row with the lowest ID (nulls last) per SimHash cluster. Null and empty texts share one cluster."""
    return drop_near_duplicates(
        docs, queries.SIMHASH_SHINGLE_WORDS, queries.SIMHASH_MAX_DISTANCE
    )


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop rows whose own text contains a benchmark item. Rows with null or empty text are kept."""
    return drop_contaminated(
        docs, find_leaks(docs, queries.read_table(spark, sf_dir, "benchmark"))
    )


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Mask credentials and update ``n_chars``. No rows are dropped, and rows without findings are unchanged."""
    return redact_secrets(docs, length="n_chars" if "n_chars" in docs.columns else None)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each piece's token IDs and position in a sequence. Null or empty text yields only the EOS token."""
    return pack_pieces(queries.tokenize_with_checksums(docs), queries.SEQUENCE_TOKENS)


STAGES = [
    ("toxicity", remove_toxic),
    ("simhash_near_dedup", remove_near_duplicates),
    ("benchmark_decontamination", remove_benchmark_leaks),
    ("secret_scan", mask_secrets),
    ("best_fit_packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents``, materializing each result as Parquet for the next stage to read."""
    docs = queries.read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs


def main() -> None:
    """Run the pipeline in the Spark session configured by ``spark-submit``."""
    parser = argparse.ArgumentParser(
        description="Turn raw documents into packed training sequences."
    )
    parser.add_argument(
        "data",
        help="folder with documents.parquet, labels.parquet and benchmark.parquet",
    )
    parser.add_argument("output", help="new folder for the packed pieces")
    args = parser.parse_args()
    run(
        SparkSession.builder.appName("corpus-pipeline").getOrCreate(), args.data
    ).write.parquet(args.output)


if __name__ == "__main__":
    main()
