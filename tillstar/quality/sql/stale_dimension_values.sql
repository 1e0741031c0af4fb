-- uses: dim_product, dim_customer, dim_shipper, dim_order_status
WITH compared AS (
    SELECT 'dim_product' AS dimension_name, to_json(d) AS stored, to_json(f) AS latest
    FROM dim_product d JOIN (
        FROM raw_products QUALIFY row_number() OVER (
            PARTITION BY product_id
            ORDER BY batch_no DESC, name, description, sku, base_price, created_at) = 1
    ) f USING (product_id)
    UNION ALL
    SELECT 'dim_customer', to_json(d), to_json(f)
    FROM dim_customer d JOIN (
        SELECT *, date_joined AS join_date FROM raw_customers QUALIFY row_number() OVER (
            PARTITION BY customer_id
            ORDER BY batch_no DESC, first_name, last_name, email, phone, date_joined) = 1
    ) f USING (customer_id)
    UNION ALL
    SELECT 'dim_shipper', to_json(d), to_json(f)
    FROM dim_shipper d JOIN (
        FROM raw_shippers QUALIFY row_number() OVER (
            PARTITION BY shipper_id ORDER BY batch_no DESC, name, phone, tracking_url_template) = 1
    ) f USING (shipper_id)
    UNION ALL
    SELECT 'dim_order_status', to_json(d), to_json(f)
    FROM dim_order_status d JOIN (
        FROM raw_order_statuses QUALIFY row_number() OVER (
            PARTITION BY order_status_id ORDER BY batch_no DESC, status_name, description) = 1
    ) f USING (order_status_id)
), attributes AS (
    SELECT dimension_name, unnest(names) AS column_name
    FROM (VALUES
        ('dim_product', ['name', 'description', 'sku', 'base_price', 'created_at']),
        ('dim_customer', ['first_name', 'last_name', 'email', 'phone', 'join_date']),
        ('dim_shipper', ['name', 'phone', 'tracking_url_template']),
        ('dim_order_status', ['status_name', 'description'])
    ) AS listed (dimension_name, names)
)
SELECT dimension_name, column_name, count(stored) AS member_count,
       count(*) FILTER ((stored ->> column_name) IS DISTINCT FROM (latest ->> column_name))
           AS stale_count,
       stale_count / nullif(member_count, 0) AS stale_rate
FROM attributes LEFT JOIN compared USING (dimension_name)
GROUP BY dimension_name, column_name
