-- uses: load_orders_csv as raw_orders, loaded_order_items as raw_order_items
-- uses: load_products_csv as raw_products, loaded_product_categories as raw_product_categories
-- uses: loaded_categories as raw_categories, loaded_customers as raw_customers
-- uses: load_addresses_csv as raw_addresses, loaded_shippers as raw_shippers
-- uses: loaded_order_statuses as raw_order_statuses, fact_order_item
-- The fact when the loadable CSV records take the place of the landed tables.
SELECT * FROM fact_order_item
