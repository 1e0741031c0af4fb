-- uses: placed_orders
WITH days AS (
    SELECT unnest(generate_series(DATE '2020-01-01', DATE '2029-12-31', INTERVAL 1 DAY))::DATE AS d
)
SELECT strftime(d, '%Y%m%d')::INTEGER AS date_key, d AS actual_date, strftime(d, '%a') AS day_name,
       day(d)::INTEGER AS day_of_month, week(d)::INTEGER AS week, month(d)::INTEGER AS month,
       quarter(d)::INTEGER AS quarter, year(d)::INTEGER AS year, isodow(d) >= 6 AS is_weekend,
       count(order_id) AS order_count
FROM days LEFT JOIN placed_orders ON order_date = d
GROUP BY d
