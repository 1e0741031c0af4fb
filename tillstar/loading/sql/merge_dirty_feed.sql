-- uses: dirty_records, conform_dirty_order_lines
WITH feed_orders AS (
    SELECT longs[1] AS order_id, longs[6] AS customer_id, moments[2]::DATE AS order_date,
           CASE lower(trim(texts[5], ' '))
               WHEN 'pending' THEN 'Pending' WHEN 'shipped' THEN 'Shipped'
               WHEN 'delivered' THEN 'Delivered' WHEN 'cancelled' THEN 'Cancelled'
               ELSE 'Unknown'
           END AS status_name
    FROM dirty_records
    WHERE table_name = 'orders'
    QUALIFY row_number() OVER (
        PARTITION BY order_id ORDER BY customer_id, order_date, status_name
    ) = 1
), couriers AS (
    SELECT longs[2] AS order_id, first(texts[5] ORDER BY moments[4], texts[5]) AS courier
    FROM dirty_records
    WHERE table_name = 'deliveries' AND texts[5] <> ''
    GROUP BY ALL
), feed_products AS (
    SELECT p.longs[1] AS product_id,
           first(c.texts[2] ORDER BY c.longs[1], c.texts[2]) AS category_name
    FROM dirty_records p JOIN dirty_records c ON c.longs[1] = p.longs[6]
    WHERE p.table_name = 'products' AND c.table_name = 'categories'
    GROUP BY ALL
), feed_customers AS (
    SELECT DISTINCT longs[1] AS customer_id FROM dirty_records WHERE table_name = 'customers'
), homes AS (
    SELECT longs[8] AS customer_id,
           first(texts[5] ORDER BY longs[1], texts[4],
                 nullif(concat_ws(' ', longs[2], texts[3]), ''), texts[6], texts[5])
               AS default_state
    FROM dirty_records
    WHERE table_name = 'addresses'
    GROUP BY ALL
)
SELECT order_id, order_date, product_id, category_name, customer_id, default_state,
       coalesce(courier, 'Unknown') AS shipper_name, status_name, quantity,
       (quantity * unit_price)::DECIMAL(12, 2) AS extended_price
FROM conform_dirty_order_lines
JOIN feed_orders USING (order_id)
JOIN feed_products USING (product_id)
JOIN feed_customers USING (customer_id)
LEFT JOIN homes USING (customer_id)
LEFT JOIN couriers USING (order_id)
WHERE verdict = 'ok'
