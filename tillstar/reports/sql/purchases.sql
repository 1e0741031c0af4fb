-- uses: load_orders_csv, loaded_order_items
SELECT customer_id, product_id, order_date
FROM load_orders_csv JOIN loaded_order_items USING (order_id)
