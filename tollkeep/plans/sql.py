"""Shared DuckDB SQL fragments for the reference queries used in tests.

The SQL favors clarity over scalability and deliberately differs from the Spark jobs: it uses ranking
windows, plain joins and correlated subqueries.
"""

from tollkeep.functions.csv_text import MISSING_TOKENS
from tollkeep.tables import BILLING, CUSTOMERS, PLANS, Table

MISSING_TOKENS_SQL = "(" + ", ".join(f"'{token}'" for token in MISSING_TOKENS) + ")"
IS_LATE = "(payment_date <= due_date) IS NOT TRUE"
TOTAL_BILL_AMOUNT = "coalesce(sum(bill_amount), 0)::DECIMAL(28,2)"
CLOSING_RUN = "TIMESTAMP '2024-12-31 10:00:00'"
NEW_YEAR_RUN = "TIMESTAMP '2025-01-01 10:00:00'"


def latest_first_order_sql(table: Table) -> str:
    """Build the ORDER BY expressions that rank the latest row for a key first."""
    tiebreakers = (
        f"{name} DESC NULLS LAST" for name in table.columns if name != table.key
    )
    return ", ".join(["updated_at DESC NULLS FIRST", "batch_ts DESC", *tiebreakers])


def current(
    table: Table,
    relation: str | None = None,
    where: str = "true",
    per: str | None = None,
) -> str:
    """Select the latest row per key from ``relation``, which defaults to the table's history."""
    return f"""(
        SELECT * FROM {relation or table.name + "_history"} WHERE {where}
        QUALIFY row_number() OVER (PARTITION BY {per or table.key} ORDER BY {latest_first_order_sql(table)}) = 1)"""


def watermark_sql(table: Table) -> str:
    """Select a table's stored watermark, falling back to the epoch."""
    lookup_sql = f"SELECT last_run_date FROM etl_last_run_metadata WHERE table_name = '{table.name}'"
    return f"coalesce(({lookup_sql}), TIMESTAMP '1970-01-01')"


def delta(table: Table, since: str | None = None) -> str:
    """Select the source rows created or updated after ``since``, which defaults to the table's watermark."""
    since = since or watermark_sql(table)
    return f"(SELECT * FROM {table.name}_source WHERE created_at > {since} OR updated_at > {since})"


def nullify_missing_tokens_sql(table: Table, relation: str) -> str:
    """Select from ``relation``, replacing missing-value tokens with null."""
    string_columns = [
        name for name, sql_type in table.columns.items() if sql_type == "string"
    ]
    replacements = ", ".join(
        f"CASE WHEN {name} NOT IN {MISSING_TOKENS_SQL} THEN {name} END AS {name}"
        for name in string_columns
    )
    return (
        f"(SELECT * REPLACE ({replacements}) FROM {relation})"
        if string_columns
        else relation
    )


def history_after_backup_sql(table: Table) -> str:
    """Select a table's history after the closing run's backup."""
    return nullify_missing_tokens_sql(
        table,
        f"(FROM {table.name}_history UNION ALL SELECT *, {CLOSING_RUN} FROM {delta(table)})",
    )


def rows_equal_sql(table: Table, left: str, right: str) -> str:
    """Build a null-safe equality predicate over all of a table's columns."""
    return " AND ".join(
        f"{left}.{name} IS NOT DISTINCT FROM {right}.{name}" for name in table.columns
    )


LATEST_BILLS = current(BILLING)
LATEST_CUSTOMERS = current(CUSTOMERS)
LATEST_PLANS = current(PLANS)
DISTINCT_RATINGS = "(SELECT DISTINCT * EXCLUDE (batch_ts) FROM customer_rating_history)"


def join_customers_sql(
    relation: str = LATEST_BILLS, customers: str = LATEST_CUSTOMERS, how: str = "INNER"
) -> str:
    """Join ``relation`` to customers to add the segment and connection type."""
    return f"""(
        SELECT r.*, c.value_segment, c.connection_type, c.batch_ts IS NOT NULL AS has_customer
        FROM {relation} r {how} JOIN {customers} c ON r.customer_id IS NOT DISTINCT FROM c.customer_id)"""


def late_report_sql(
    bills: str = LATEST_BILLS, customers: str = LATEST_CUSTOMERS
) -> str:
    """Select the late-payment report."""
    return f"""(
        SELECT customer_id, value_segment, connection_type, count(*) AS late_payment_count
        FROM {join_customers_sql(bills, customers)}
        WHERE {IS_LATE} AND customer_id IS NOT NULL AND value_segment IS NOT NULL AND connection_type IS NOT NULL
        GROUP BY ALL)"""


def bills_with_tier_sql(
    bills: str = LATEST_BILLS,
    customers: str = LATEST_CUSTOMERS,
    plans: str = LATEST_PLANS,
) -> str:
    """Select the bills whose customer segment matches a plan tier, adding it as ``plan_tier``."""
    return f"""(
        SELECT b.*, tier AS plan_tier
        FROM {join_customers_sql(bills, customers)} b JOIN {plans} p ON value_segment = tier)"""


def ratings_per_run_sql(
    ratings: str = "customer_rating_history", customers: str | None = None
) -> str:
    """Select the average rating per connection type for each run."""
    return f"""(
        SELECT r.batch_ts, connection_type, avg(rating) AS average_rating
        FROM (SELECT DISTINCT * FROM {ratings}) r
        JOIN {current(CUSTOMERS, customers, per="batch_ts, customer_id")} c
          ON r.batch_ts = c.batch_ts AND r.customer_id IS NOT DISTINCT FROM c.customer_id
        WHERE connection_type IS NOT NULL
        GROUP BY ALL)"""
