-- The sum of each order's lines within each batch.
SELECT batch_no, order_id, coalesce(sum(quantity::DECIMAL(20, 0) * unit_price), 0) AS line_total
FROM raw_order_items
GROUP BY ALL
