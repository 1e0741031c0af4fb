WITH versions AS (
    SELECT *
    FROM raw_orders
    WHERE order_id IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY order_id, batch_no
        ORDER BY customer_id, order_status_id, ship_address_id, shipper_id, order_date, total_amount
    ) = 1
)
SELECT later.batch_no, earlier.order_status_id AS old_status_id,
       later.order_status_id AS new_status_id, count(*) AS order_count,
       coalesce(sum(later.total_amount), 0) AS order_value
FROM versions later
ASOF JOIN versions earlier
    ON later.order_id = earlier.order_id AND later.batch_no > earlier.batch_no
WHERE later.order_status_id IS DISTINCT FROM earlier.order_status_id
GROUP BY ALL
