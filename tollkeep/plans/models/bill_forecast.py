"""Per-customer bill amount forecasting.

A bill is modelled as the segment's baseline amount times a per-customer usage factor. Historical bills are
normalised by the baseline of the customer's segment at issue time, so a plan change affects the forecast
immediately. The baseline is a geometric mean and the factor an exact median, so both are robust to outliers.
"""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tollkeep.operators.joins import broadcast_or_salted_join
from tollkeep.operators.ordered import compute_medians
from tollkeep.operators.skew import find_hot_keys
from tollkeep.plans.analytics.amounts import join_segment_at_issue
from tollkeep.plans.current import get_current_customers, get_current_rows
from tollkeep.plans.models.training import (
    PointInTimeHistories,
    join_predictions_to_new_bills,
)
from tollkeep.runtime import materialize
from tollkeep.sources.interfaces import HistorySource
from tollkeep.tables import PLANS

# Prior weight, in bills, that shrinks a customer's usage factor towards 1.
_PRIOR_BILLS = 0.5


def forecast_new_bills(histories: HistorySource, cut_off: datetime) -> DataFrame:
    """Train on batches before ``cut_off`` and add a ``predicted_amount`` to every bill issued since."""
    estimates, default_amount = estimate_bill_amounts(
        PointInTimeHistories(histories, cut_off)
    )
    predicted_amount = F.round(F.coalesce("expected_amount", F.lit(default_amount)), 2)
    return join_predictions_to_new_bills(
        estimates, histories, cut_off, ["customer_id", "bill_amount"]
    ).select(
        "billing_id",
        "customer_id",
        "bill_amount",
        predicted_amount.alias("predicted_amount"),
    )


def estimate_bill_amounts(
    training_histories: PointInTimeHistories,
) -> tuple[DataFrame, float]:
    """Return each known customer's ``expected_amount`` and a default amount for unseen customers."""
    charges = materialize(
        join_segment_at_issue(training_histories).filter("bill_amount > 0")
    )
    baselines = materialize(_compute_segment_baselines(charges, training_histories))
    default_amount = float(
        baselines.selectExpr("try_divide(sum(level * bills), sum(bills))").first()[0]
        or 1
    )

    def join_baseline(df: DataFrame, salt_column: str) -> DataFrame:
        joined = broadcast_or_salted_join(
            df, baselines.drop("bills"), ["value_segment"], [salt_column], "left"
        )
        return joined.withColumn(
            "level", F.expr(f"coalesce(double(level), {default_amount}D)")
        )

    usage = (
        join_baseline(charges, "billing_id")
        .selectExpr("customer_id", "bill_amount / level AS usage")
        .dropna()
    )
    usage_factors = compute_medians(
        usage, find_hot_keys(charges, ["customer_id"]), "usage"
    ).selectExpr(
        "customer_id",
        f"pow(median, value_count / (value_count + {_PRIOR_BILLS}D)) AS factor",
    )
    customers = get_current_customers(training_histories, ["value_segment"]).filter(
        "customer_id IS NOT NULL"
    )
    estimates = join_baseline(
        customers.join(usage_factors, "customer_id", "full"), "customer_id"
    ).selectExpr("customer_id", "level * coalesce(factor, 1) AS expected_amount")
    return estimates, default_amount


def _compute_segment_baselines(
    charges: DataFrame, training_histories: PointInTimeHistories
) -> DataFrame:
    """Return each segment's geometric mean bill as ``level``, falling back to the monthly fee if it has no bills."""
    # Sum the logarithms as decimals so the result does not depend on row order.
    segment_stats = charges.groupBy("value_segment").agg(
        F.expr("count(*) AS bills"),
        F.expr(
            "CAST(exp(sum(CAST(ln(bill_amount) AS decimal(9,6))) / count(*)) AS decimal(20,2)) AS typical"
        ),
    )
    fees = (
        get_current_rows(training_histories, PLANS, ["monthly_fee"])
        .dropna()
        .filter("monthly_fee > 0")
    )
    return segment_stats.join(
        fees.withColumnRenamed("tier", "value_segment"), "value_segment", "full"
    ).selectExpr(
        "value_segment",
        "coalesce(typical, monthly_fee) AS level",
        "coalesce(bills, 0) AS bills",
    )
