-- uses: placed_orders
WITH typed AS (
    SELECT *, if(order_date = min(order_date) OVER (PARTITION BY customer_id), 'New', 'Returning')
                  AS customer_type
    FROM placed_orders
    WHERE customer_id IS NOT NULL AND in_calendar
)
SELECT date_trunc('month', order_date)::DATE AS month_start, customer_type,
       count(DISTINCT customer_id) AS customer_count, count(*) AS order_count,
       coalesce(sum(total_amount), 0) AS order_value
FROM typed
GROUP BY ALL
