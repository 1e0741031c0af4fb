-- The declared columns of a batch's tables, by position.
SELECT table_name, generate_subscripts(columns, 1) AS column_position,
       split_part(unnest(columns), ' ', 1) AS column_name,
       split_part(unnest(columns), ' ', 2) AS kind
FROM (
    SELECT table_name, regexp_split_to_array(declaration, ',\s+') AS columns
    FROM (VALUES
        ('orders', 'order_id long, customer_id long, order_status_id long, ship_address_id long,
                    shipper_id long, order_date date, total_amount money'),
        ('order_items', 'order_id long, product_id long, quantity long, unit_price money'),
        ('products', 'product_id long, name text, description text, sku text, base_price money,
                      created_at timestamp'),
        ('product_categories', 'product_id long, category_id long'),
        ('categories', 'category_id long, name text, description text'),
        ('customers', 'customer_id long, first_name text, last_name text, email text, phone text,
                       date_joined date'),
        ('addresses', 'address_id long, customer_id long, line1 text, line2 text, city text,
                       state text, postal_code text, country text, is_default boolean'),
        ('shippers', 'shipper_id long, name text, phone text, tracking_url_template text'),
        ('order_statuses', 'order_status_id long, status_name text, description text'),
        ('reviews', 'review_id long, product_id long, customer_id long, rating long,
                     review_text text, review_date date'),
        ('inventory', 'inventory_id long, product_id long, quantity_available long,
                       reorder_level long, last_updated timestamp'),
        ('customer_wishlist', 'customer_id long, product_id long, added_at timestamp'),
        ('payments', 'payment_id long, order_id long, payment_method text, payment_date date,
                      amount money, status text')
    ) AS declared (table_name, declaration)
)
