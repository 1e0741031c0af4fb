-- The shipper dimension after all batches, without its surrogate key.
SELECT shipper_id, name, phone, tracking_url_template, batch_no
FROM raw_shippers
QUALIFY shipper_id IS NULL OR batch_no = min(batch_no) OVER (PARTITION BY shipper_id)
