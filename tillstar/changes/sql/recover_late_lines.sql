-- uses: placed_orders, sold_lines
WITH timed AS (
    SELECT l.*, o.batch_no AS order_at,
           (SELECT min(p.batch_no) FROM raw_products p WHERE p.product_id = l.product_id)
               AS product_at,
           (SELECT min(c.batch_no) FROM raw_customers c WHERE c.customer_id = o.customer_id)
               AS customer_at
    FROM sold_lines l LEFT JOIN placed_orders o USING (order_id)
)
SELECT order_id, product_id, quantity, unit_price, batch_no,
       if(order_at + product_at + customer_at IS NULL, NULL,
          greatest(order_at, product_at, customer_at)) AS released_batch_no,
       CASE WHEN (order_at <= batch_no) IS NOT TRUE THEN 'order'
            WHEN (product_at <= batch_no) IS NOT TRUE THEN 'product'
            WHEN (customer_at <= batch_no) IS NOT TRUE THEN 'customer' END AS waited_for
FROM timed
WHERE waited_for IS NOT NULL
