SELECT *, row_number() OVER (ORDER BY batch_no, order_id, product_id) AS line_key
FROM (
    SELECT order_id, product_id, min(batch_no) AS batch_no
    FROM raw_order_items
    WHERE order_id IS NOT NULL AND product_id IS NOT NULL
    GROUP BY order_id, product_id
)
