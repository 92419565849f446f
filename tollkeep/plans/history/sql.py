"""DuckDB reference SQL for the history queries."""

from tollkeep.plans.current import BILL_VALUE_COLUMNS
from tollkeep.plans.sql import (
    LATEST_BILLS,
    CLOSING_RUN,
    LATEST_CUSTOMERS,
    current,
    delta,
    rows_equal_sql,
    join_customers_sql,
)
from tollkeep.tables import BILLING, CUSTOMERS

CURRENT_BILLS = "SELECT * FROM " + current(
    BILLING,
    "(SELECT *, count(*) OVER (PARTITION BY billing_id) AS history_rows FROM billing_history)",
)

CURRENT_CUSTOMERS_BY_CHANGE_TIME = f"""
    SELECT c.*, NOT ({rows_equal_sql(CUSTOMERS, "c", "d")} AND c.batch_ts = d.batch_ts) AS differs_from_default
    FROM (SELECT * FROM customer_information_history
          QUALIFY 1 = row_number() OVER (
              PARTITION BY customer_id
              ORDER BY coalesce(updated_at, created_at) DESC NULLS LAST, batch_ts DESC,
                       {", ".join(f"{name} DESC NULLS LAST" for name in CUSTOMERS.columns)})) c
    JOIN {LATEST_CUSTOMERS} d ON c.customer_id IS NOT DISTINCT FROM d.customer_id"""

CURRENT_STATE_MERGE = f"""
    SELECT n.*, CASE WHEN o.batch_ts IS NULL THEN 'inserted'
                     WHEN {rows_equal_sql(BILLING, "n", "o")} AND n.batch_ts = o.batch_ts THEN 'kept'
                     ELSE 'updated' END AS action
    FROM {current(BILLING, f"(FROM billing_history UNION ALL SELECT *, {CLOSING_RUN} FROM {delta(BILLING)})")} n
    LEFT JOIN {LATEST_BILLS} o ON n.billing_id IS NOT DISTINCT FROM o.billing_id"""

_MID_YEAR_FILTER = "batch_ts <= TIMESTAMP '2024-07-01'"

POINT_IN_TIME_RESTORE = f"""
    SELECT {", ".join(BILLING.columns)}, has_customer, value_segment, connection_type
    FROM {join_customers_sql(current(BILLING, where=_MID_YEAR_FILTER), current(CUSTOMERS, where=_MID_YEAR_FILTER), "LEFT")}"""

CUSTOMER_VERSION_INTERVALS = """
    WITH versions AS (
        SELECT customer_id, value_segment, connection_type, coalesce(updated_at, created_at) AS valid_from
        FROM customer_information_history WHERE customer_id IS NOT NULL AND valid_from IS NOT NULL
        QUALIFY 1 = row_number() OVER (
            PARTITION BY customer_id, valid_from
            ORDER BY batch_ts DESC, value_segment DESC NULLS LAST, connection_type DESC NULLS LAST)),
    starts AS (
        SELECT * FROM versions WINDOW timeline AS (PARTITION BY customer_id ORDER BY valid_from)
        QUALIFY row_number() OVER timeline = 1
             OR value_segment IS DISTINCT FROM lag(value_segment) OVER timeline
             OR connection_type IS DISTINCT FROM lag(connection_type) OVER timeline)
    SELECT customer_id, row_number() OVER stretches::INT AS version_no, value_segment, connection_type,
           valid_from, lead(valid_from) OVER stretches AS valid_to
    FROM starts WINDOW stretches AS (PARTITION BY customer_id ORDER BY valid_from)"""

BILL_CHANGE_FEED = f"""
    WITH seen AS (
        SELECT h.*, run FROM (SELECT DISTINCT billing_id, batch_ts AS run FROM billing_history) r
        JOIN billing_history h ON h.billing_id IS NOT DISTINCT FROM r.billing_id AND batch_ts <= run)
    SELECT n.billing_id, n.run AS batch_ts, if(o.run IS NULL, 'insert', 'update') AS change_type,
           {", ".join(f"o.{name} AS old_{name}, n.{name} AS new_{name}" for name in BILL_VALUE_COLUMNS)}
    FROM {current(BILLING, "seen", per="billing_id, run")} n
    LEFT JOIN {current(BILLING, "seen", where="batch_ts < run", per="billing_id, run")} o
      ON n.billing_id IS NOT DISTINCT FROM o.billing_id AND n.run = o.run
    WHERE o.run IS NULL OR {" OR ".join(f"o.{name} IS DISTINCT FROM n.{name}" for name in BILL_VALUE_COLUMNS)}"""

HISTORY_COMPACTION = """
    SELECT * EXCLUDE (batch_ts), min(batch_ts) AS first_batch_ts, max(batch_ts) AS last_batch_ts,
           count(*) AS copies
    FROM billing_history GROUP BY ALL"""

HISTORY_RETENTION = f"""
    SELECT *, true AS in_base FROM {current(BILLING, where="batch_ts < TIMESTAMP '2024-10-01'")}
    UNION ALL SELECT *, false FROM billing_history WHERE batch_ts >= TIMESTAMP '2024-10-01'"""

CUSTOMER_ERASURE = f"""
    WITH closed AS (
        SELECT customer_id FROM customer_information_history WHERE customer_id IS NOT NULL
        EXCEPT SELECT customer_id FROM customer_information_source),
    closed_bills AS (SELECT billing_id FROM {LATEST_BILLS} WHERE customer_id IN (FROM closed)),
    marked AS (
        SELECT 'billing' AS table_name, batch_ts,
               customer_id IN (FROM closed) OR billing_id IN (FROM closed_bills) AS erased FROM billing_history
        UNION ALL
        SELECT 'customer_information', batch_ts, customer_id IN (FROM closed) FROM customer_information_history
        UNION ALL
        SELECT 'customer_rating', batch_ts, customer_id IN (FROM closed) FROM customer_rating_history)
    SELECT table_name, batch_ts, count(*) FILTER (erased) AS rows_erased,
           count(*) FILTER (erased IS NOT TRUE) AS rows_kept
    FROM marked GROUP BY ALL"""
