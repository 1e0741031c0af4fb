-- uses: wide_fact, dim_shipper, dim_order_status
SELECT 'dim_product' AS dimension_name, count(*) AS fact_rows, 0::BIGINT AS null_keys,
       0::BIGINT AS dangling_keys, count(DISTINCT product_id) AS used_rows
FROM wide_fact
UNION ALL
SELECT 'dim_customer', count(*), 0, 0, count(DISTINCT customer_id) FROM wide_fact
UNION ALL
SELECT 'dim_shipper', count(*), 0, 0,
       (SELECT count(*) FROM dim_shipper SEMI JOIN wide_fact USING (shipper_id))
FROM wide_fact
UNION ALL
SELECT 'dim_order_status', count(*), 0, 0,
       (SELECT count(*) FROM dim_order_status SEMI JOIN wide_fact USING (order_status_id))
FROM wide_fact
UNION ALL
SELECT 'dim_date', count(*), count(*) FILTER (order_date IS NULL),
       count(*) FILTER (NOT in_calendar), count(DISTINCT order_date) FILTER (in_calendar)
FROM wide_fact
