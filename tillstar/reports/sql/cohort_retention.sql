-- uses: placed_orders
WITH activity AS (
    SELECT customer_id, date_trunc('month', order_date)::DATE AS month_start,
           min(month_start) OVER (PARTITION BY customer_id) AS cohort_month,
           date_diff('month', cohort_month, month_start) AS months_since
    FROM placed_orders
    WHERE customer_id IS NOT NULL AND in_calendar
), cohorts AS (
    SELECT cohort_month, count(DISTINCT customer_id) AS cohort_size,
           date_diff('month', cohort_month, (SELECT max(month_start) FROM activity)) AS span
    FROM activity
    GROUP BY cohort_month
), grid AS (
    SELECT *, unnest(generate_series(0, span)) AS months_since FROM cohorts
)
SELECT cohort_month, months_since::INTEGER AS months_since, cohort_size,
       count(DISTINCT customer_id) AS active_customers, active_customers / cohort_size AS retention
FROM grid LEFT JOIN activity USING (cohort_month, months_since)
GROUP BY cohort_month, months_since, cohort_size
