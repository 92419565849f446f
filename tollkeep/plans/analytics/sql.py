"""DuckDB reference SQL for the analytics queries that return exact results."""

from tollkeep.plans.sql import (
    LATEST_BILLS,
    LATEST_CUSTOMERS,
    DISTINCT_RATINGS,
    IS_LATE,
    LATEST_PLANS,
    TOTAL_BILL_AMOUNT,
    current,
    bills_with_tier_sql,
    join_customers_sql,
)
from tollkeep.tables import CUSTOMERS

LATE_RATE_BY_SEGMENT = f"""
    SELECT CASE WHEN value_segment IS NULL THEN if(connection_type IS NULL, 'all', 'connection')
                ELSE if(connection_type IS NULL, 'segment', 'both') END AS grain, *
    FROM (SELECT value_segment, connection_type, count(*) AS bill_count, count(*) FILTER ({IS_LATE}) AS late_count,
                 count(DISTINCT customer_id) FILTER ({IS_LATE}) AS late_customers,
                 late_count / bill_count AS late_rate
          FROM {join_customers_sql()}
          WHERE customer_id IS NOT NULL AND value_segment IS NOT NULL AND connection_type IS NOT NULL
          GROUP BY CUBE (value_segment, connection_type) HAVING count(*) > 0)"""

RECEIVABLES_AGING = f"""
    SELECT value_segment,
           CASE WHEN age > 90 THEN 'over 90' WHEN age > 60 THEN '61-90' WHEN age > 30 THEN '31-60'
                WHEN age > 0 THEN '1-30' WHEN age <= 0 THEN 'not due' ELSE 'no due date' END AS age_band,
           count(*) AS bill_count, {TOTAL_BILL_AMOUNT} AS open_amount, count(DISTINCT customer_id) AS customer_count
    FROM (SELECT *, DATE '2024-12-13' - due_date AS age FROM {join_customers_sql(how="LEFT")})
    WHERE bill_amount > 0 AND (payment_date <= DATE '2024-12-13') IS NOT TRUE
    GROUP BY 1, 2"""

DAILY_OVERDUE_BALANCE = f"""
    SELECT day::DATE AS balance_date, count(bill_amount) AS overdue_bills, {TOTAL_BILL_AMOUNT} AS overdue_amount,
           count(DISTINCT customer_id) AS overdue_customers
    FROM generate_series(DATE '2024-01-01', DATE '2024-12-31', INTERVAL 1 DAY) days(day)
    LEFT JOIN (FROM {LATEST_BILLS} WHERE bill_amount > 0)
      ON day > due_date AND day < coalesce(payment_date, DATE '9999-12-31')
    GROUP BY day"""

LATE_PAYMENT_STREAKS = f"""
    WITH bills AS (
        SELECT customer_id, due_date, {IS_LATE} AS late, count(*) OVER (PARTITION BY customer_id) AS last_place,
               row_number() OVER (PARTITION BY customer_id ORDER BY due_date, billing_id) AS place
        FROM {LATEST_BILLS} WHERE billing_id IS NOT NULL AND customer_id IS NOT NULL AND due_date IS NOT NULL),
    streaks AS (
        SELECT customer_id, island, count(*) AS n, min(due_date) AS first_due, max(due_date) AS last_due,
               bool_or(place = last_place) AS ongoing
        FROM (SELECT *, place - row_number() OVER (PARTITION BY customer_id ORDER BY place) AS island
              FROM bills WHERE late)
        GROUP BY ALL)
    SELECT customer_id, count(*) AS streak_count, max(n) AS longest_streak,
           first(first_due ORDER BY n DESC, island) AS longest_from,
           first(last_due ORDER BY n DESC, island) AS longest_to,
           coalesce(max(n) FILTER (ongoing), 0) AS current_streak
    FROM streaks GROUP BY customer_id"""

BILL_PLAN_FACTS = f"""
    SELECT billing_id, customer_id, bill_amount, due_date, NOT ({IS_LATE}) AS on_time, connection_type, tier,
           monthly_fee
    FROM {join_customers_sql()} b JOIN {LATEST_PLANS} p ON value_segment IS NOT DISTINCT FROM tier"""

AVG_BILL_BY_TIER_WHEN_ISSUED = f"""
    SELECT value_segment AS plan_tier, count(*) AS bill_count, avg(bill_amount) AS average_bill_amount
    FROM (SELECT bill_amount, value_segment
          FROM {LATEST_BILLS} b JOIN customer_information_history c
            ON b.customer_id IS NOT DISTINCT FROM c.customer_id
           AND coalesce(c.updated_at, c.created_at) <= b.created_at
          QUALIFY 1 = row_number() OVER (
              PARTITION BY billing_id
              ORDER BY coalesce(c.updated_at, c.created_at) DESC, c.batch_ts DESC, value_segment DESC NULLS LAST))
    WHERE value_segment IN (SELECT tier FROM plans_history)
    GROUP BY ALL"""

MONTHLY_BILLING_BY_TIER = f"""
    WITH months AS (
        SELECT plan_tier, date_trunc('month', created_at)::DATE AS bill_month, count(*) AS bill_count,
               {TOTAL_BILL_AMOUNT} AS total_amount, avg(bill_amount) AS average_bill_amount
        FROM {bills_with_tier_sql()} WHERE created_at IS NOT NULL GROUP BY 1, 2)
    SELECT m.*, p.total_amount AS previous_total,
           sum(m.total_amount) OVER (PARTITION BY m.plan_tier ORDER BY m.bill_month)::DECIMAL(28,2)
             AS running_total
    FROM months m
    LEFT JOIN months p ON p.plan_tier = m.plan_tier AND p.bill_month + INTERVAL 1 MONTH = m.bill_month"""

BILL_AMOUNT_SPIKES = f"""
    SELECT billing_id, customer_id, bill_amount, middle::DOUBLE AS median_amount,
           bill_amount::DOUBLE / middle::DOUBLE AS spike_ratio
    FROM (SELECT *, median(bill_amount::DECIMAL(24,3)) OVER (PARTITION BY customer_id) AS middle
          FROM {LATEST_BILLS} WHERE billing_id IS NOT NULL AND customer_id IS NOT NULL AND bill_amount > 0)
    WHERE bill_amount > 3 * middle"""

DUPLICATE_BILLS = f"""
    SELECT billing_id, customer_id, due_date, bill_amount, min(billing_id) OVER charge AS original_billing_id,
           count(*) OVER charge AS group_size
    FROM {LATEST_BILLS}
    WHERE billing_id IS NOT NULL AND customer_id IS NOT NULL AND due_date IS NOT NULL AND bill_amount IS NOT NULL
    WINDOW charge AS (PARTITION BY customer_id, due_date, bill_amount)
    QUALIFY billing_id > original_billing_id"""

AVG_RATING_OVER_HISTORY = f"""
    SELECT connection_type, count(*) AS response_count, count(rating) AS rating_count,
           avg(rating) AS average_rating
    FROM {join_customers_sql(DISTINCT_RATINGS)} WHERE connection_type IS NOT NULL GROUP BY ALL"""

ROLLING_RATING_TREND = f"""
    WITH rated AS (
        SELECT connection_type, created_at::DATE AS day, rating FROM {join_customers_sql(DISTINCT_RATINGS)}
        WHERE connection_type IS NOT NULL AND rating IS NOT NULL AND created_at IS NOT NULL)
    SELECT connection_type, rating_date, count(*) FILTER (day = rating_date) AS day_count,
           count(*) AS window_count, avg(rating) AS window_average
    FROM (SELECT DISTINCT connection_type, day AS rating_date FROM rated) JOIN rated USING (connection_type)
    WHERE rating_date - day BETWEEN 0 AND 29
    GROUP BY connection_type, rating_date"""

RATING_BY_LATENESS = f"""
    WITH bills AS {LATEST_BILLS},
    customers AS (
        SELECT *, (SELECT count(*) FROM bills b WHERE b.customer_id = c.customer_id AND {IS_LATE}) AS late
        FROM {LATEST_CUSTOMERS} c WHERE customer_id IS NOT NULL AND connection_type IS NOT NULL)
    SELECT connection_type,
           CASE WHEN late = 0 THEN '0' WHEN late <= 2 THEN '1-2' WHEN late <= 5 THEN '3-5' ELSE '6+' END
             AS late_band,
           count(DISTINCT customer_id) AS customer_count, count(rating) AS rating_count,
           avg(rating) AS average_rating
    FROM customers LEFT JOIN {DISTINCT_RATINGS} r USING (customer_id)
    GROUP BY 1, 2"""

CUSTOMER_OVERVIEW = f"""
    SELECT c.customer_id, value_segment, connection_type, monthly_fee, billed.*, rated.*,
           (SELECT count(DISTINCT device_id) FROM device_information_source d WHERE d.customer_id = c.customer_id)
             AS device_count
    FROM {LATEST_CUSTOMERS} c LEFT JOIN {LATEST_PLANS} p ON value_segment IS NOT DISTINCT FROM tier,
         LATERAL (SELECT count(*) AS bill_count, count(*) FILTER ({IS_LATE}) AS late_payment_count,
                         {TOTAL_BILL_AMOUNT} AS total_billed
                  FROM {LATEST_BILLS} b WHERE b.customer_id = c.customer_id) billed,
         LATERAL (SELECT count(rating) AS rating_count, avg(rating) AS average_rating
                  FROM {DISTINCT_RATINGS} r WHERE r.customer_id = c.customer_id) rated
    WHERE c.customer_id IS NOT NULL"""

LINKED_ACCOUNT_LATE_PAYMENTS = f"""
    WITH RECURSIVE uses AS (
        SELECT DISTINCT customer_id, handset_serial FROM device_information_source WHERE customer_id IS NOT NULL),
    links AS (
        SELECT a.customer_id AS one, b.customer_id AS other FROM uses a JOIN uses b USING (handset_serial)
        WHERE NOT regexp_full_match(handset_serial, '0*')),
    reach(customer_id, member) AS (
        SELECT customer_id, customer_id FROM uses
        UNION SELECT customer_id, other FROM reach JOIN links ON member = one)
    SELECT reach.customer_id, min(member) AS group_id, count(*) AS group_size,
           coalesce(sum(late), 0)::BIGINT AS group_late_count
    FROM reach LEFT JOIN (SELECT customer_id, count(*) AS late FROM {LATEST_BILLS} WHERE {IS_LATE} GROUP BY ALL) b
      ON b.customer_id = member
    GROUP BY reach.customer_id"""

SEGMENT_MIGRATION = f"""
    SELECT *, customer_count / sum(customer_count) OVER (PARTITION BY is_new, from_segment) AS from_share
    FROM (SELECT o.customer_id IS NULL AS is_new, o.value_segment AS from_segment,
                 n.value_segment AS to_segment, count(*) AS customer_count
          FROM {LATEST_CUSTOMERS} n
          LEFT JOIN {current(CUSTOMERS, where="batch_ts < TIMESTAMP '2024-07-01'")} o USING (customer_id)
          WHERE n.customer_id IS NOT NULL GROUP BY ALL)"""

SEGMENT_MIX_PROJECTION = f"""
    WITH RECURSIVE known AS (
        SELECT * FROM customer_information_history
        JOIN generate_series(4, 12) months(month) ON batch_ts < make_date(2024, month, 1)
        WHERE customer_id IS NOT NULL),
    snapshots AS (
        SELECT customer_id, month, coalesce(value_segment, 'unknown') AS segment
        FROM {current(CUSTOMERS, "known", per="customer_id, month")}),
    observed AS (
        SELECT a.segment AS origin, b.segment AS target,
               count(*) / sum(count(*)) OVER (PARTITION BY a.segment) AS share
        FROM snapshots a JOIN snapshots b ON a.customer_id = b.customer_id AND b.month = a.month + 1
        GROUP BY a.segment, b.segment),
    shares AS (
        FROM observed
        UNION ALL SELECT DISTINCT segment, segment, (segment NOT IN (SELECT origin FROM observed))::INT
        FROM snapshots),
    mix(months_ahead, segment, expected_customers) AS (
        SELECT 0, segment, count(*) FILTER (month = 12)::DOUBLE FROM snapshots GROUP BY segment
        UNION ALL
        SELECT months_ahead + 1, target, sum(expected_customers * share)
        FROM mix JOIN shares ON segment = origin WHERE months_ahead < 12 GROUP BY months_ahead, target)
    SELECT * FROM mix"""
