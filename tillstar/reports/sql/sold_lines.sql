-- The lines of the first batch that has their order and product.
SELECT *, coalesce(quantity::DECIMAL(20, 0) * unit_price, 0) AS amount
FROM raw_order_items
WHERE order_id IS NOT NULL AND product_id IS NOT NULL
QUALIFY batch_no = min(batch_no) OVER (PARTITION BY order_id, product_id)
