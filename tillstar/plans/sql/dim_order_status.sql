-- The status dimension after all batches, without its surrogate key.
SELECT order_status_id, status_name, description, batch_no
FROM raw_order_statuses
QUALIFY order_status_id IS NULL OR batch_no = min(batch_no) OVER (PARTITION BY order_status_id)
