-- uses: latest_orders
WITH shippers AS (
    SELECT shipper_id, first(name ORDER BY batch_no DESC, name) AS shipper_name
    FROM raw_shippers
    GROUP BY shipper_id
), statuses AS (
    SELECT order_status_id, first(status_name ORDER BY batch_no DESC, status_name) AS status_name
    FROM raw_order_statuses
    GROUP BY order_status_id
)
SELECT shipper_id, order_status_id, shipper_name, status_name, count(*) AS order_count,
       coalesce(sum(total_amount), 0) AS order_value, min(order_date) AS oldest_order_date,
       count(*) / sum(count(*)) OVER (PARTITION BY shipper_id) AS shipper_share
FROM latest_orders LEFT JOIN shippers USING (shipper_id) LEFT JOIN statuses USING (order_status_id)
GROUP BY shipper_id, order_status_id, shipper_name, status_name
