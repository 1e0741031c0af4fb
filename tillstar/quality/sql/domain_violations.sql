-- uses: dirty_records
WITH domains (table_name, column_name, column_position, allowed) AS (
    VALUES ('orders', 'Order_status', 5, ['Pending', 'Shipped', 'Delivered', 'Cancelled']),
           ('payments', 'PaymentMode', 3, ['Card', 'Cash', 'UPI', 'Wallet']),
           ('deliveries', 'Delivery_status', 3, ['Pending', 'Shipped', 'Delivered'])
), fields AS (
    SELECT table_name, column_name, allowed, texts[column_position] AS bad_value,
           count(*) OVER (PARTITION BY table_name) AS records
    FROM dirty_records JOIN domains USING (table_name)
)
SELECT table_name, column_name, bad_value, count(*) AS record_count,
       count(*) / max(records) AS record_share
FROM fields
WHERE list_contains(allowed, bad_value) IS NOT TRUE
GROUP BY ALL
