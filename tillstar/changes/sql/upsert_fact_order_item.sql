-- uses: latest_orders
WITH lines AS (
    SELECT order_id, product_id, coalesce(sum(quantity), 0)::BIGINT AS units,
           coalesce(sum(quantity::DECIMAL(20, 0) * unit_price), 0) AS extended_price,
           min(batch_no) OVER line AS first_batch_no, batch_no AS line_batch_no
    FROM raw_order_items
    WHERE order_id IS NOT NULL AND product_id IS NOT NULL
    GROUP BY order_id, product_id, batch_no
    WINDOW line AS (PARTITION BY order_id, product_id)
    QUALIFY batch_no = max(batch_no) OVER line
)
SELECT order_id, product_id, units AS quantity, extended_price, customer_id, order_status_id,
       order_date, first_batch_no, line_batch_no
FROM lines LEFT JOIN latest_orders USING (order_id)
