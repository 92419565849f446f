"""Tests for the ML models: holdout accuracy, no leakage from later batches, and a prediction for every row."""

from datetime import date
from functools import cache

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.support import InMemoryTables, assert_matches_sql, make_df
from tollkeep.plans.current import current_bills
from tollkeep.plans.models import queries, sql
from tollkeep.plans.models.behaviour import FEATURES, cluster_customers
from tollkeep.plans.models.bill_forecast import forecast_new_bills
from tollkeep.plans.models.late_risk import score_new_bills
from tollkeep.plans.models.rating_text import estimate_new_ratings
from tollkeep.plans.year_end import Q4_START
from tollkeep.sources.warehouse import Warehouse
from tollkeep.tables import BILLING, CUSTOMERS, PLANS, RATINGS

# Maps each query to its prediction column, that column's valid range, and reference SQL for the other columns.
OUTPUTS = {
    queries.late_payment_risk: ("late_probability", (0, 1), sql.SCORED_BILLS),
    queries.bill_amount_forecast: ("predicted_amount", (0, 1e16), sql.FORECAST_BILLS),
    queries.rating_estimate: ("estimated_rating", (1, 5), sql.ESTIMATED_RATINGS),
    queries.payment_behaviour_clusters: ("cluster_id", (0, 3), sql.PAYMENT_BEHAVIOUR),
}


@cache
def run_cached_query(query, spark, folder):
    return query(spark, folder)


@pytest.mark.parametrize("tables", ["sample_tables", "awkward_tables", "empty_tables"])
@pytest.mark.parametrize("query", OUTPUTS)
def test_every_row_has_prediction_in_range(request, spark, query, tables):
    folder = request.getfixturevalue(tables)
    prediction_col, (lower_bound, upper_bound), reference_sql = OUTPUTS[query]
    result = run_cached_query(query, spark, folder)
    assert_matches_sql(result.drop(prediction_col), folder, reference_sql)
    assert all(
        lower_bound <= row[prediction_col] <= upper_bound for row in result.collect()
    )


def test_late_risk_meets_holdout_auc_and_calibration_thresholds(spark, sample_tables):
    due_dates_df = current_bills(Warehouse(spark, sample_tables), ["due_date"])
    scored_df = run_cached_query(queries.late_payment_risk, spark, sample_tables).join(
        due_dates_df, "billing_id"
    )
    bills = scored_df.where(F.col("due_date") < date(2024, 12, 1)).toPandas()
    late_count = bills.is_late.sum()
    late_rank_sum = bills.late_probability.rank()[bills.is_late].sum()
    assert (late_rank_sum - late_count * (late_count + 1) / 2) / (
        late_count * (len(bills) - late_count)
    ) >= 0.70
    assert bills.late_probability.mean() == pytest.approx(
        bills.is_late.mean(), abs=0.03
    )


def test_forecast_holdout_mae_beats_median_baseline(spark, sample_tables):
    bills = (
        run_cached_query(queries.bill_amount_forecast, spark, sample_tables)
        .dropna(subset="bill_amount")
        .toPandas()
    )
    amounts = bills.bill_amount.astype(float)
    assert (amounts - bills.predicted_amount).abs().mean() <= 0.35 * (
        amounts - amounts.median()
    ).abs().mean()


def test_rating_holdout_rmse_beats_mean_baseline(spark, sample_tables):
    ratings = (
        run_cached_query(queries.rating_estimate, spark, sample_tables)
        .where("rating BETWEEN 1 AND 5")
        .toPandas()
    )
    assert np.sqrt(
        ((ratings.rating - ratings.estimated_rating) ** 2).mean()
    ) <= 0.75 * ratings.rating.std(ddof=0)


def test_clusters_are_compact_converged_and_ordered_by_lateness(spark, sample_tables):
    customers = run_cached_query(
        queries.payment_behaviour_clusters, spark, sample_tables
    ).toPandas()
    points, labels = (
        customers[list(FEATURES)].to_numpy(),
        customers.cluster_id.to_numpy(),
    )
    points = (points - points.mean(axis=0)) / points.std(axis=0)
    centroids = np.array(
        [points[labels == cluster].mean(axis=0) for cluster in range(4)]
    )
    squared_distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
    assert (squared_distances.argmin(axis=1) == labels).mean() >= 0.95
    assert (
        squared_distances[np.arange(len(labels)), labels].sum()
        <= 0.55 * (points**2).sum()
    )
    assert centroids[0, 0] < centroids[3, 0]


@pytest.mark.parametrize(
    ("model", "query"),
    [
        (score_new_bills, queries.late_payment_risk),
        (forecast_new_bills, queries.bill_amount_forecast),
        (estimate_new_ratings, queries.rating_estimate),
    ],
)
def test_future_outcomes_do_not_leak_into_predictions(
    spark, sample_tables, model, query
):
    warehouse = Warehouse(spark, sample_tables)

    def perturb_future_batches(table, **overrides):
        is_future_batch = f"batch_ts >= TIMESTAMP_NTZ '{Q4_START}'"
        perturbed_columns = {
            name: F.expr(f"IF({is_future_batch}, {value}, {name})")
            for name, value in overrides.items()
        }
        return warehouse.history(table).withColumns(perturbed_columns)

    histories = InMemoryTables(
        billing=perturb_future_batches(
            BILLING, bill_amount="bill_amount + 500", payment_date="payment_date + 100"
        ),
        customer_information=perturb_future_batches(
            CUSTOMERS, value_segment="'Diamond'", connection_type="'Fibre'"
        ),
        customer_rating=perturb_future_batches(RATINGS, rating="rating - 2"),
        plans=perturb_future_batches(PLANS, monthly_fee="1"),
    )

    def collect_predictions(df):
        return dict(df.select(df.columns[0], OUTPUTS[query][0]).collect())

    assert collect_predictions(model(histories, Q4_START)) == collect_predictions(
        run_cached_query(query, spark, sample_tables)
    )


def test_models_handle_single_customer_with_constant_values(spark):
    def make_history_df(table, **values):
        dates = (date(2024, month, 1) for month in (3, 8, 11))
        base_rows = (
            {table.key: day.month, "created_at": day, "due_date": day, "batch_ts": day}
            for day in dates
        )
        return make_df(
            spark, table.history_columns, *(row | values for row in base_rows)
        )

    histories = InMemoryTables(
        billing=make_history_df(BILLING, customer_id=1, bill_amount=10),
        customer_rating=make_history_df(RATINGS, customer_id=1, rating=4),
        customer_information=make_df(spark, CUSTOMERS.history_columns),
        plans=make_df(spark, PLANS.history_columns),
    )
    assert score_new_bills(histories, Q4_START).first().late_probability > 0.8
    assert forecast_new_bills(histories, Q4_START).first().predicted_amount == 10
    assert estimate_new_ratings(histories, Q4_START).first().estimated_rating == 4
    assert cluster_customers(histories).first().cluster_id == 0
