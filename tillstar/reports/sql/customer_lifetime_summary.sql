-- uses: placed_orders, sold_lines
WITH gaps AS (
    SELECT customer_id,
           order_date - lag(order_date) OVER (PARTITION BY customer_id ORDER BY order_date) AS gap
    FROM (SELECT DISTINCT customer_id, order_date FROM placed_orders WHERE order_date IS NOT NULL)
), products AS (
    SELECT customer_id, product_id, sum(amount) AS amount
    FROM sold_lines JOIN placed_orders USING (order_id)
    GROUP BY customer_id, product_id
), spending AS (
    SELECT customer_id, sum(amount) AS spent, count(*) AS products,
           first(product_id ORDER BY amount DESC, product_id) AS top_product_id
    FROM products
    GROUP BY customer_id
), rhythm AS (
    SELECT customer_id, avg(gap) AS mean_gap_days FROM gaps GROUP BY customer_id
)
SELECT customer_id, count(*) AS order_count, min(order_date) AS first_order_date,
       max(order_date) AS last_order_date, mean_gap_days, coalesce(spent, 0) AS revenue,
       coalesce(products, 0) AS product_count, top_product_id
FROM placed_orders LEFT JOIN spending USING (customer_id) LEFT JOIN rhythm USING (customer_id)
WHERE customer_id IS NOT NULL
GROUP BY ALL
