-- uses: dirty_records, dirty_layouts
WITH declared (table_name, column_name, parent) AS (
    VALUES ('products', 'Category_CategoryID', 'categories'),
           ('products', 'Seller_Seller_id', 'sellers'),
           ('orders', 'Customer_customer_id', 'customers'),
           ('order_items', 'Order_Order_id', 'orders'),
           ('order_items', 'Product_product_id', 'products'),
           ('addresses', 'Customer_Customer_id', 'customers'),
           ('reviews', 'Product_Product_id', 'products'),
           ('reviews', 'Customer_Customer_id', 'customers'),
           ('payments', 'ORDER_Order_id', 'orders'),
           ('payments', 'Customer_Customer_id', 'customers'),
           ('wishlists', 'Customer_id', 'customers'),
           ('deliveries', 'Order_id', 'orders')
), children AS (
    SELECT table_name, column_name, parent, coalesce(texts[column_position], '') AS text,
           longs[column_position] AS id
    FROM declared
    JOIN dirty_layouts USING (table_name, column_name)
    JOIN dirty_records USING (table_name)
), parents AS (
    SELECT DISTINCT table_name AS parent, longs[1] AS id, true AS is_known FROM dirty_records
)
SELECT table_name AS child_table, column_name AS child_column, count(*) AS record_count,
       count(*) FILTER (text = '') AS null_count,
       count(*) FILTER (text <> '' AND id IS NULL) AS invalid_count,
       count(id) FILTER (is_known IS NULL) AS orphan_count,
       count(DISTINCT id) FILTER (is_known IS NULL) AS orphan_ids
FROM children LEFT JOIN parents USING (parent, id)
GROUP BY ALL
