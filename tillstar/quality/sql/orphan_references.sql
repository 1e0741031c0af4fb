WITH parents AS (
    SELECT 'customer_id' AS child_column, customer_id AS id, batch_no FROM raw_customers
    UNION ALL SELECT 'order_status_id', order_status_id, batch_no FROM raw_order_statuses
    UNION ALL SELECT 'shipper_id', shipper_id, batch_no FROM raw_shippers
    UNION ALL SELECT 'ship_address_id', address_id, batch_no FROM raw_addresses
    UNION ALL SELECT 'order_id', order_id, batch_no FROM raw_orders
    UNION ALL SELECT 'product_id', product_id, batch_no FROM raw_products
    UNION ALL SELECT 'category_id', category_id, batch_no FROM raw_categories
), children (child_table, child_column, id, batch_no) AS (
    SELECT 'raw_orders', 'customer_id', customer_id, batch_no FROM raw_orders
    UNION ALL SELECT 'raw_orders', 'order_status_id', order_status_id, batch_no FROM raw_orders
    UNION ALL SELECT 'raw_orders', 'shipper_id', shipper_id, batch_no FROM raw_orders
    UNION ALL SELECT 'raw_orders', 'ship_address_id', ship_address_id, batch_no FROM raw_orders
    UNION ALL SELECT 'raw_order_items', 'order_id', order_id, batch_no FROM raw_order_items
    UNION ALL SELECT 'raw_order_items', 'product_id', product_id, batch_no FROM raw_order_items
    UNION ALL SELECT 'raw_payments', 'order_id', order_id, batch_no FROM raw_payments
    UNION ALL SELECT 'raw_addresses', 'customer_id', customer_id, batch_no FROM raw_addresses
    UNION ALL
    SELECT 'raw_product_categories', 'product_id', product_id, batch_no FROM raw_product_categories
    UNION ALL
    SELECT 'raw_product_categories', 'category_id', category_id, batch_no
    FROM raw_product_categories
), arrivals AS (
    SELECT child_column, id, min(batch_no) AS arrived_in FROM parents GROUP BY ALL
)
SELECT child_table, child_column, batch_no, count(*) AS row_count,
       count(*) FILTER (id IS NULL) AS null_count,
       count(*) FILTER (arrived_in > batch_no) AS late_count,
       count(id) FILTER (arrived_in IS NULL) AS orphan_count,
       count(DISTINCT id) FILTER (arrived_in IS NULL) AS orphan_ids
FROM children LEFT JOIN arrivals USING (child_column, id)
GROUP BY ALL
