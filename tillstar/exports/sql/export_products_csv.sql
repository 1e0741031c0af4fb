SELECT product_id, name, description, sku, base_price, created_at, batch_no FROM raw_products
