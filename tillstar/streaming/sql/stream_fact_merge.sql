-- uses: wide_fact
SELECT order_id, product_id, customer_id, shipper_id, order_status_id, order_date, quantity,
       amount::DECIMAL(12, 2) AS extended_price, batch_no
FROM wide_fact
