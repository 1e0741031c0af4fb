-- uses: star_row_batches
WITH last AS (
    SELECT max(batch_no) AS batch_no
    FROM (
        SELECT batch_no FROM raw_orders UNION SELECT batch_no FROM raw_order_items
        UNION SELECT batch_no FROM raw_products UNION SELECT batch_no FROM raw_product_categories
        UNION SELECT batch_no FROM raw_categories UNION SELECT batch_no FROM raw_customers
        UNION SELECT batch_no FROM raw_addresses UNION SELECT batch_no FROM raw_shippers
        UNION SELECT batch_no FROM raw_order_statuses
    )
)
SELECT table_name, count(batch_no) AS rows_before,
       CASE table_name
           WHEN 'dim_customer' THEN (
               SELECT least(count(*), 1) FROM raw_customers NATURAL JOIN last
               WHERE customer_id IS NULL)
           WHEN 'dim_shipper' THEN (
               SELECT count(*) FROM raw_shippers NATURAL JOIN last WHERE shipper_id IS NULL)
           WHEN 'dim_order_status' THEN (
               SELECT count(*) FROM raw_order_statuses NATURAL JOIN last
               WHERE order_status_id IS NULL)
           ELSE 0
       END AS rows_added
FROM star_row_batches
GROUP BY table_name
