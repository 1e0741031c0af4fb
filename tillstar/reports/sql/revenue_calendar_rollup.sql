-- uses: placed_orders, sold_lines
WITH sales AS (
    SELECT *, year(order_date)::INTEGER AS year, quarter(order_date)::INTEGER AS quarter,
           month(order_date)::INTEGER AS month
    FROM sold_lines JOIN placed_orders USING (order_id)
    WHERE in_calendar
)
SELECT CASE WHEN month IS NOT NULL THEN 'month' WHEN quarter IS NOT NULL THEN 'quarter'
            WHEN year IS NOT NULL THEN 'year' ELSE 'total' END AS period_type,
       year, quarter, month, sum(amount) AS revenue, coalesce(sum(quantity), 0)::BIGINT AS units,
       count(DISTINCT order_id) AS order_count, count(DISTINCT customer_id) AS customer_count
FROM sales
GROUP BY ROLLUP (year, quarter, month)
HAVING count(*) > 0
