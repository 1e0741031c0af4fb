-- uses: wide_fact
SELECT date_trunc('month', order_date)::DATE AS month_start, order_date, order_id, product_id,
       customer_id, category_id, shipper_name, status_name, quantity,
       amount::DECIMAL(12, 2) AS extended_price
FROM wide_fact
WHERE in_calendar
