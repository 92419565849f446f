"""Helpers for generating synthetic text and building test DataFrames."""

import random
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tollkeep.runtime import create_small_dataframe

SYLLABLES = ("ka", "lo", "mi", "ren", "su", "ta", "vö", "wen", "xi", "zu", "é", "ba")
VOCABULARY = [
    first + second + suffix
    for first in SYLLABLES
    for second in SYLLABLES
    for suffix in ("", "n", "sa")
]


def words(rng: random.Random, count: int) -> list[str]:
    return rng.choices(VOCABULARY, k=count)


def random_text(rng: random.Random, word_count: int) -> str:
    return " ".join(words(rng, word_count))


def documents(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    return create_small_dataframe(spark, list(rows), "doc_id long, text string")


def pages(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    return create_small_dataframe(
        spark, list(rows), "page_id long, url string, html string"
    )


def add_conflicting_columns(df: DataFrame, *names: str) -> DataFrame:
    """Add columns whose names collide with an operator's internal columns, plus one whose name needs quoting."""
    return df.withColumns({name: F.lit("theirs") for name in (*names, "odd.na`me")})
