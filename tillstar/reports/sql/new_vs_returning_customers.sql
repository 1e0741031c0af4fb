-- uses: wide_fact
SELECT if(order_date = first_date, 'New', 'Returning') AS customer_type,
       count(DISTINCT customer_id) AS customer_count
FROM (SELECT *, min(order_date) OVER (PARTITION BY customer_id) AS first_date FROM wide_fact)
GROUP BY customer_type
