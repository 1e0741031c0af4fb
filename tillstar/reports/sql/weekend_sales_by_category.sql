-- uses: placed_orders, sold_lines, main_categories
SELECT category_id, year(order_date)::INTEGER AS year, count(*) AS line_count,
       coalesce(sum(amount) FILTER (isodow(order_date) >= 6), 0) AS weekend_revenue,
       coalesce(sum(amount) FILTER (isodow(order_date) < 6), 0) AS weekday_revenue,
       weekend_revenue / nullif(sum(amount), 0) AS weekend_share
FROM sold_lines JOIN placed_orders USING (order_id) LEFT JOIN main_categories USING (product_id)
WHERE in_calendar
GROUP BY category_id, year
