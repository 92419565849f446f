"""Rating prediction from feedback text and customer features.

A ridge regression is trained on hashed unigrams and bigrams of the full text, the customer's connection type
and the customer's rating history. It is solved in a single pass over the ratings.
"""

from datetime import datetime

from pyspark.ml import PipelineModel
from pyspark.ml.feature import (
    FeatureHasher,
    HashingTF,
    NGram,
    Normalizer,
    VectorAssembler,
)
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tollkeep.operators.aggregates import aggregate_partial_means
from tollkeep.operators.joins import salted_join
from tollkeep.plans.current import get_current_customers, find_hot_customers
from tollkeep.plans.models.training import SCORE_DIGITS, PointInTimeHistories
from tollkeep.runtime import cached, materialize
from tollkeep.sources.interfaces import HistorySource
from tollkeep.tables import RATINGS

LOWEST_RATING, HIGHEST_RATING = 1, 5
TERM_BUCKETS = 1024
_GROUP_BUCKETS = 64

# Prior weight, in ratings, given to the overall mean when estimating a customer's rating bias (``leaning``).
_PRIOR_RATINGS = 3


def get_latest_ratings(rating_history: DataFrame) -> DataFrame:
    """Return the latest row per ``rating_id`` by batch, with its earliest batch timestamp as ``first_seen``."""
    value_columns = [name for name in RATINGS.columns if name != RATINGS.key]
    return (
        rating_history.filter("rating_id IS NOT NULL")
        .groupBy("rating_id")
        .agg(
            F.max(F.struct("batch_ts", *value_columns)).alias("latest"),
            F.expr("min(batch_ts) AS first_seen"),
        )
        .select(
            "rating_id",
            "latest.customer_id",
            "latest.rating",
            "latest.feedback",
            "first_seen",
        )
    )


def estimate_new_ratings(histories: HistorySource, cut_off: datetime) -> DataFrame:
    """Train on batches before ``cut_off`` and add an ``estimated_rating`` to every response first seen since."""
    training_histories = PointInTimeHistories(histories, cut_off)
    new_responses = get_latest_ratings(histories.history(RATINGS)).filter(
        f"first_seen >= TIMESTAMP_NTZ '{cut_off}'"
    )
    valid_ratings = materialize(
        get_latest_ratings(training_histories.history(RATINGS)).filter(
            F.col("rating").between(LOWEST_RATING, HIGHEST_RATING)
        )
    )
    example_count, mean_rating = valid_ratings.selectExpr(
        "count(*)", "avg(rating)"
    ).first()

    if example_count:
        customer_stats = materialize(
            _build_customer_rating_stats(valid_ratings, training_histories)
        )
        hot_keys = find_hot_customers(histories, RATINGS)
        # Leave each example's own rating out of its customer's stats to match scoring and avoid target leakage.
        examples = salted_join(
            valid_ratings, customer_stats, hot_keys, ["rating_id"], "left"
        ).withColumns(
            {
                "value_count": F.expr("value_count - 1"),
                "value_sum": F.expr("value_sum - rating"),
            }
        )
        penalty = _compute_ridge_penalty(example_count)
        regression = LinearRegression(
            labelCol="rating", solver="normal", regParam=penalty, aggregationDepth=3
        )
        with cached(
            _add_features(examples, mean_rating).select("rating", "features")
        ) as training_df:
            model = regression.fit(training_df)
        scoring_df = salted_join(
            new_responses, customer_stats, hot_keys, ["rating_id"], "left"
        )
        predictions = model.transform(_add_features(scoring_df, mean_rating))
    else:
        predictions = new_responses.withColumn(
            "prediction", F.lit((LOWEST_RATING + HIGHEST_RATING) / 2)
        )

    estimate_sql = f"round(least(greatest(prediction, {LOWEST_RATING}), {HIGHEST_RATING}), {SCORE_DIGITS})"
    return predictions.selectExpr(
        "rating_id", "customer_id", "rating", f"{estimate_sql} AS estimated_rating"
    )


def _compute_ridge_penalty(example_count: int) -> float:
    """Return the L2 regularisation strength, which is higher when there are few examples per feature."""
    return max(0.5 * TERM_BUCKETS / example_count, 1e-4)


def _build_customer_rating_stats(
    ratings: DataFrame, training_histories: PointInTimeHistories
) -> DataFrame:
    """Return each customer's connection type and the sum and count of their ratings."""
    rating_stats = aggregate_partial_means(
        ratings.filter("customer_id IS NOT NULL"), ["customer_id"], "rating"
    )
    customers = get_current_customers(training_histories, ["connection_type"]).filter(
        "customer_id IS NOT NULL"
    )
    return rating_stats.join(customers, "customer_id", "full")


def _add_features(responses: DataFrame, mean_rating: float) -> DataFrame:
    """Add a ``features`` vector, including an interaction between customer rating bias and feedback with no tokens."""
    tokens_df = responses.selectExpr(
        "*",
        r"regexp_extract_all(lower(coalesce(feedback, '')), r'[\p{L}\p{M}\p{N}]+|\p{So}', 0) AS words",
        f"coalesce((value_sum - value_count * {mean_rating}D) / (value_count + {_PRIOR_RATINGS}), 0) AS leaning",
        "IF(size(words) = 0, leaning, 0) AS silent_leaning",
    )
    bigrams_df = NGram(n=2, inputCol="words", outputCol="pairs").transform(tokens_df)
    feature_pipeline = PipelineModel(
        [
            HashingTF(
                inputCol="terms", outputCol="term_counts", numFeatures=TERM_BUCKETS
            ),
            Normalizer(p=1.0, inputCol="term_counts", outputCol="term_shares"),
            FeatureHasher(
                inputCols=["connection_type"],
                outputCol="group",
                numFeatures=_GROUP_BUCKETS,
            ),
            VectorAssembler(
                inputCols=["term_shares", "group", "leaning", "silent_leaning"],
                outputCol="features",
            ),
        ]
    )
    return feature_pipeline.transform(
        bigrams_df.withColumn("terms", F.concat("words", "pairs"))
    )
