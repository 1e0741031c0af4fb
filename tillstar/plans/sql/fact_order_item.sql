-- uses: wide_fact
-- The fact with ids in place of surrogate keys.
SELECT order_id, product_id, customer_id, shipper_id, order_status_id,
       strftime(order_date, '%Y%m%d')::INTEGER AS order_date_key, quantity, unit_price,
       amount::DECIMAL(12, 2) AS extended_price, batch_no
FROM wide_fact
