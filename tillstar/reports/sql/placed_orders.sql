-- Each order as it was first sent.
SELECT *, year(order_date) BETWEEN 2020 AND 2029 AS in_calendar
FROM raw_orders
WHERE order_id IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY order_id
    ORDER BY batch_no, customer_id, order_status_id, ship_address_id, shipper_id, order_date,
             total_amount
) = 1
