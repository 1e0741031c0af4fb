-- uses: placed_orders, line_totals
WITH paid AS (
    SELECT order_id, sum(amount) AS paid_total
    FROM (SELECT DISTINCT order_id, payment_id, amount FROM raw_payments WHERE status = 'Captured')
    GROUP BY order_id
)
SELECT order_id, total_amount, line_total, paid_total,
       coalesce(abs(total_amount - line_total) <= 0.01, false) AS total_matches,
       coalesce(abs(paid_total - line_total) <= 0.01, false) AS payment_matches
FROM placed_orders
LEFT JOIN line_totals USING (batch_no, order_id)
LEFT JOIN paid USING (order_id)
WHERE NOT total_matches OR NOT payment_matches
