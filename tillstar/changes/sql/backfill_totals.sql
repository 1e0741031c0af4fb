-- uses: line_totals
SELECT 'orders' AS table_name, batch_no, order_id, NULL::BIGINT AS payment_id,
       total_amount AS old_amount, line_total AS new_amount
FROM raw_orders LEFT JOIN line_totals USING (batch_no, order_id)
UNION ALL
SELECT 'payments', batch_no, order_id, payment_id, amount, line_total
FROM raw_payments LEFT JOIN line_totals USING (batch_no, order_id)
