-- The product dimension after all batches, without its surrogate key.
SELECT product_id, sku, p.name, p.description, base_price, created_at, category_id,
       c.name AS category_name, c.description AS category_description, batch_no
FROM raw_products p
JOIN raw_product_categories USING (batch_no, product_id)
JOIN raw_categories c USING (batch_no, category_id)
QUALIFY row_number() OVER (
    PARTITION BY product_id
    ORDER BY batch_no, category_id, c.name, c.description, p.name, p.description, sku, base_price,
             created_at
) = 1
