"""DuckDB reference SQL for the model outputs, excluding the prediction columns."""

from tollkeep.plans.sql import LATEST_BILLS, IS_LATE
from tollkeep.tables import RATINGS

_NEW_BILLS = f"{LATEST_BILLS} WHERE billing_id IS NOT NULL AND created_at >= TIMESTAMP '2024-10-01'"

SCORED_BILLS = f"SELECT billing_id, customer_id, {IS_LATE} AS is_late FROM {_NEW_BILLS}"

FORECAST_BILLS = f"SELECT billing_id, customer_id, bill_amount FROM {_NEW_BILLS}"

ESTIMATED_RATINGS = f"""
    SELECT rating_id, customer_id, rating FROM customer_rating_history WHERE rating_id IS NOT NULL
    WINDOW answer AS (PARTITION BY rating_id)
    QUALIFY min(batch_ts) OVER answer >= TIMESTAMP '2024-10-01' AND 1 = row_number() OVER (
        answer ORDER BY batch_ts DESC, {", ".join(f"{name} DESC NULLS LAST" for name in RATINGS.columns)})"""

PAYMENT_BEHAVIOUR = f"""
    SELECT customer_id, avg(({IS_LATE})::INT) AS late_share, avg((payment_date IS NULL)::INT) AS unpaid_share,
           ln(avg(bill_amount)) AS log_amount
    FROM {LATEST_BILLS} WHERE customer_id IS NOT NULL AND bill_amount > 0 GROUP BY customer_id"""
