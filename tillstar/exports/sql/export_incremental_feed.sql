WITH last AS (
    SELECT max(batch_no) AS batch_no FROM raw_orders
), new_orders AS (
    SELECT order_id, row_number() OVER (ORDER BY order_id) AS number
    FROM raw_orders
    WHERE order_id IS NOT NULL
    GROUP BY order_id
    HAVING min(batch_no) = (FROM last)
), prices AS (
    SELECT product_id, min(base_price) AS price
    FROM raw_products NATURAL JOIN last
    GROUP BY product_id
), totals AS (
    SELECT order_id, count(*) AS lines, sum(quantity::DECIMAL(20, 0) * price) AS total
    FROM raw_order_items NATURAL JOIN last LEFT JOIN prices USING (product_id)
    GROUP BY order_id
)
SELECT n.order_id AS source_order_id,
       number + (SELECT coalesce(max(o.order_id), 0) FROM raw_orders o
                 WHERE batch_no < (FROM last)) AS order_id,
       number + (SELECT coalesce(max(p.payment_id), 0) FROM raw_payments p
                 WHERE batch_no < (FROM last)) AS payment_id,
       coalesce(lines, 0) AS line_count, coalesce(total, 0) AS total_amount
FROM new_orders n LEFT JOIN totals USING (order_id)
