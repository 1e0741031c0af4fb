-- uses: loaded_order_items
SELECT order_id, product_id, quantity, unit_price, batch_no
FROM loaded_order_items
QUALIFY order_id IS NULL OR product_id IS NULL
     OR batch_no = min(batch_no) OVER (PARTITION BY order_id, product_id)
