-- uses: placed_orders, sold_lines
WITH sales AS (
    SELECT order_date AS actual_date, sum(amount) AS amount
    FROM sold_lines JOIN placed_orders USING (order_id)
    WHERE in_calendar
    GROUP BY order_date
), days AS (
    SELECT unnest(generate_series(min(actual_date), max(actual_date), INTERVAL 1 DAY))::DATE
               AS actual_date
    FROM sales
), series AS (
    SELECT actual_date, coalesce(amount, 0) AS revenue FROM days LEFT JOIN sales USING (actual_date)
)
SELECT *, sum(revenue) OVER (PARTITION BY year(actual_date) ORDER BY actual_date) AS revenue_ytd,
       sum(revenue) OVER (ORDER BY actual_date RANGE INTERVAL 6 DAYS PRECEDING) AS revenue_7d,
       (SELECT revenue FROM series past WHERE past.actual_date = series.actual_date - 364)
           AS revenue_364d_ago
FROM series
