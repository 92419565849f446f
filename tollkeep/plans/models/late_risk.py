"""Late-payment risk scoring for new bills.

A logistic regression is trained to predict one quarter's late rate from a customer's earlier payment history,
then applied to the full history up to the cut-off. Bills are aggregated per customer first, so the training set
has one weighted row per customer regardless of the number of bills.
"""

from datetime import datetime, timedelta

from pyspark.ml.feature import FeatureHasher, VectorAssembler
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tollkeep.functions.billing import is_late
from tollkeep.plans.current import (
    BILL_VALUE_COLUMNS,
    CUSTOMER_GROUP_COLUMNS,
    current_bills,
    get_current_customers,
)
from tollkeep.plans.models.training import (
    SCORE_DIGITS,
    PointInTimeHistories,
    join_predictions_to_new_bills,
)
from tollkeep.runtime import cached, materialize
from tollkeep.sources.interfaces import HistorySource

# Payments take a few days to reach a backup, so bills due just before the cut-off would look unpaid.
REPORTING_LAG = timedelta(days=7)
LABEL_PERIOD = timedelta(days=90)

# Prior weight, in bills, that shrinks a customer's late rate towards the overall rate.
_PRIOR_BILLS = 3
_GROUP_BUCKETS = 128


def score_new_bills(histories: HistorySource, cut_off: datetime) -> DataFrame:
    """Train on batches before ``cut_off`` and add a ``late_probability`` to every bill issued since."""
    risk_scores, overall_rate = estimate_customer_risks(
        PointInTimeHistories(histories, cut_off)
    )
    probability = F.round(F.coalesce("risk", F.lit(overall_rate)), SCORE_DIGITS)
    return join_predictions_to_new_bills(
        risk_scores, histories, cut_off, BILL_VALUE_COLUMNS
    ).select(
        "billing_id",
        "customer_id",
        is_late().alias("is_late"),
        probability.alias("late_probability"),
    )


def estimate_customer_risks(
    training_histories: PointInTimeHistories,
) -> tuple[DataFrame, float]:
    """Return each known customer's ``risk`` and the overall late rate as a default for unseen customers."""
    payment_counts = materialize(_aggregate_payment_counts(training_histories))
    bill_count, late_count, recent_count = (
        payment_counts.selectExpr("sum(bills)", "sum(late)", "sum(recent_bills)")
        .fillna(0)
        .first()
    )
    overall_rate = (late_count + 1) / (bill_count + 2)
    scoring_features = _add_features(payment_counts, "late", "bills", overall_rate)
    if recent_count in (0, bill_count):
        return (
            scoring_features.selectExpr("customer_id", "own_rate AS risk"),
            overall_rate,
        )

    training_features = _add_features(
        payment_counts, "late - recent_late", "bills - recent_bills", overall_rate
    )
    training_df = training_features.filter("recent_bills > 0").selectExpr(
        "features", "recent_late / recent_bills AS label", "recent_bills"
    )
    regression = GeneralizedLinearRegression(
        family="binomial",
        weightCol="recent_bills",
        regParam=10 / recent_count,
        tol=1e-3,
        predictionCol="risk",
    )
    with cached(training_df):
        model = regression.fit(training_df)
    return model.transform(scoring_features).select("customer_id", "risk"), overall_rate


def _aggregate_payment_counts(training_histories: PointInTimeHistories) -> DataFrame:
    """Count each customer's total and late bills, both overall and within the label period.

    Only bills due before the cut-off minus the reporting lag are included.
    """
    due_cut_off = (training_histories.cut_off - REPORTING_LAG).date()
    counts = (
        current_bills(training_histories)
        .filter(f"customer_id IS NOT NULL AND due_date < DATE '{due_cut_off}'")
        .withColumns(
            {
                "is_late": is_late(),
                "recent": F.expr(f"due_date >= DATE '{due_cut_off - LABEL_PERIOD}'"),
            }
        )
        .groupBy("customer_id")
        .agg(
            F.expr("count(*) AS bills"),
            F.expr("count_if(is_late) AS late"),
            F.expr("count_if(recent) AS recent_bills"),
            F.expr("count_if(recent AND is_late) AS recent_late"),
        )
    )
    customers = get_current_customers(training_histories).filter(
        "customer_id IS NOT NULL"
    )
    return counts.join(customers, "customer_id", "full").fillna(0)


def _add_features(
    payment_counts: DataFrame,
    late_count_sql: str,
    bill_count_sql: str,
    overall_rate: float,
) -> DataFrame:
    """Add a ``features`` vector of the segment, connection type and log odds of the customer's smoothed late rate."""
    rates_df = payment_counts.selectExpr(
        "*",
        f"({late_count_sql} + {_PRIOR_BILLS * overall_rate}D) / ({bill_count_sql} + {_PRIOR_BILLS}) AS own_rate",
        "ln(own_rate / (1 - own_rate)) AS own_odds",
    )
    hasher = FeatureHasher(
        inputCols=list(CUSTOMER_GROUP_COLUMNS),
        outputCol="groups",
        numFeatures=_GROUP_BUCKETS,
    )
    assembler = VectorAssembler(inputCols=["own_odds", "groups"], outputCol="features")
    return assembler.transform(hasher.transform(rates_df))
