SELECT customer_id, min(order_date) AS first_order_date,
       list_sort(list(DISTINCT order_date))[2] AS returned_on, max(order_date) AS last_order_date,
       count(DISTINCT order_id) AS order_count,
       if(returned_on IS NULL, 'New', 'Returning') AS customer_type
FROM raw_orders
WHERE order_id IS NOT NULL AND customer_id IS NOT NULL AND order_date IS NOT NULL
GROUP BY customer_id
