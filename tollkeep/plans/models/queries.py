"""Model entry points for one data directory. Predictive models score the last quarter and train on earlier batches."""

from pyspark.sql import DataFrame, SparkSession

from tollkeep.plans import year_end
from tollkeep.plans.models.behaviour import cluster_customers
from tollkeep.plans.models.bill_forecast import forecast_new_bills
from tollkeep.plans.models.late_risk import score_new_bills
from tollkeep.plans.models.rating_text import estimate_new_ratings
from tollkeep.sources.locations import open_history_source


def late_payment_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the late-payment probability of each bill in the last quarter."""
    return score_new_bills(open_history_source(spark, data_dir), year_end.Q4_START)


def bill_amount_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast the amount of each bill in the last quarter."""
    return forecast_new_bills(open_history_source(spark, data_dir), year_end.Q4_START)


def rating_estimate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the rating of each response in the last quarter from its feedback text and customer features."""
    return estimate_new_ratings(open_history_source(spark, data_dir), year_end.Q4_START)


def payment_behaviour_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group customers into four clusters by bill amount and payment behaviour."""
    return cluster_customers(open_history_source(spark, data_dir))
