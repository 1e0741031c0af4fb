WITH payments AS (
    SELECT *
    FROM raw_payments
    WHERE payment_id IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY payment_id
        ORDER BY batch_no, order_id, payment_method, payment_date, amount, status
    ) = 1
), lags AS (
    SELECT payment_method,
           payment_date - (SELECT min(order_date) FROM raw_orders o WHERE o.order_id = p.order_id)
               AS days
    FROM payments p
)
SELECT payment_method, count(*) AS payment_count, count(*) - count(days) AS unknown_count,
       count(*) FILTER (days < 0) AS early_count, count(*) FILTER (days IN (0, 1)) AS on_time_count,
       count(*) FILTER (days > 1) AS late_count, avg(days) AS mean_lag_days,
       max(days)::INTEGER AS max_lag_days
FROM lags
GROUP BY payment_method
