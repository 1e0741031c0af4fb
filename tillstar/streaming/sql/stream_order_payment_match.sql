WITH order_events AS (
    SELECT DISTINCT order_id, order_date
    FROM raw_orders
    WHERE order_id IS NOT NULL AND order_date IS NOT NULL
), payment_events AS (
    SELECT DISTINCT payment_id, order_id, payment_date
    FROM raw_payments
    WHERE status = 'Captured' AND payment_id IS NOT NULL
)
SELECT o.order_id, order_date, payment_id, payment_date, payment_id IS NOT NULL AS is_paid
FROM order_events o
LEFT JOIN payment_events p
    ON p.order_id = o.order_id AND payment_date BETWEEN order_date AND order_date + 1
