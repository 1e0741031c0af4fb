-- uses: wide_fact
SELECT order_date, sum(amount) AS total_revenue, sum(quantity)::BIGINT AS total_units,
       count(*) AS line_count, count(DISTINCT batch_no) AS refresh_count,
       max(batch_no) AS last_batch_no
FROM wide_fact
WHERE in_calendar
GROUP BY order_date
