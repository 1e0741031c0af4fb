-- uses: placed_orders
SELECT customer_id, (DATE '2025-12-31' - max(order_date))::INTEGER AS recency_days,
       count(*) AS order_count, coalesce(sum(total_amount), 0) AS order_value
FROM placed_orders
WHERE customer_id IS NOT NULL AND year(order_date) BETWEEN 2020 AND 2025
GROUP BY customer_id
