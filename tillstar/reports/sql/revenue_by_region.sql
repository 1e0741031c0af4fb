-- uses: placed_orders, sold_lines
WITH homes AS (
    SELECT customer_id, country, state
    FROM raw_addresses
    WHERE is_default
    QUALIFY row_number() OVER (
        PARTITION BY customer_id ORDER BY batch_no, address_id, country, state
    ) = 1
)
SELECT country, state, sum(amount) AS revenue, count(DISTINCT order_id) AS order_count,
       count(DISTINCT customer_id) AS customer_count
FROM sold_lines JOIN placed_orders USING (order_id) LEFT JOIN homes USING (customer_id)
GROUP BY country, state
