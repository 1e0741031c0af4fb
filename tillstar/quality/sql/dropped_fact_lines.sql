-- uses: dim_product, dim_customer, dim_shipper, dim_order_status, wide_fact
WITH pairs AS (
    SELECT l.batch_no, quantity::DECIMAL(20, 0) * unit_price AS amount, CASE
        WHEN o.order_id IS NULL THEN 'no_order'
        WHEN EXISTS (FROM wide_fact f WHERE f.order_id = l.order_id AND f.product_id = l.product_id
                     AND f.batch_no < l.batch_no) THEN 'already_loaded'
        WHEN NOT EXISTS (FROM dim_product d WHERE d.product_id = l.product_id
                         AND d.batch_no <= l.batch_no) THEN 'no_product'
        WHEN NOT EXISTS (FROM dim_customer d WHERE d.customer_id = o.customer_id
                         AND d.batch_no <= l.batch_no) THEN 'no_customer'
        WHEN NOT EXISTS (FROM dim_shipper d WHERE d.shipper_id = o.shipper_id
                         AND d.batch_no <= l.batch_no) THEN 'no_shipper'
        WHEN NOT EXISTS (FROM dim_order_status d WHERE d.order_status_id = o.order_status_id
                         AND d.batch_no <= l.batch_no) THEN 'no_status'
        ELSE 'loaded'
    END AS outcome
    FROM raw_order_items l
    LEFT JOIN raw_orders o ON o.batch_no = l.batch_no AND o.order_id = l.order_id
)
SELECT batch_no, outcome, count(*) AS pair_count, coalesce(sum(amount), 0) AS amount
FROM pairs
GROUP BY batch_no, outcome
