-- uses: dim_product, dim_customer, dim_shipper, dim_order_status
-- The fact after all batches, with the ids and names of its dimension rows.
SELECT order_id, p.product_id, c.customer_id, s.shipper_id, t.order_status_id, order_date,
       quantity, unit_price, quantity::DECIMAL(20, 0) * unit_price AS amount, o.batch_no,
       p.name AS product_name, category_id, s.name AS shipper_name, status_name,
       year(order_date) BETWEEN 2020 AND 2029 AS in_calendar
FROM raw_orders o
JOIN raw_order_items l USING (batch_no, order_id)
JOIN dim_product p ON p.product_id = l.product_id AND p.batch_no <= o.batch_no
JOIN dim_customer c ON c.customer_id = o.customer_id AND c.batch_no <= o.batch_no
JOIN dim_shipper s ON s.shipper_id = o.shipper_id AND s.batch_no <= o.batch_no
JOIN dim_order_status t ON t.order_status_id = o.order_status_id AND t.batch_no <= o.batch_no
QUALIFY o.batch_no = min(o.batch_no) OVER (PARTITION BY order_id, p.product_id)
