-- uses: wide_fact
WITH bad AS (
    SELECT DISTINCT batch_no FROM raw_orders ORDER BY batch_no LIMIT 1 OFFSET 1
), products AS (
    SELECT product_id, min(batch_no) AS since
    FROM raw_products ANTI JOIN bad USING (batch_no)
    JOIN raw_product_categories USING (batch_no, product_id)
    JOIN raw_categories USING (batch_no, category_id)
    GROUP BY product_id
), customers AS (
    SELECT customer_id, min(batch_no) AS since
    FROM raw_customers ANTI JOIN bad USING (batch_no)
    GROUP BY customer_id
), shippers AS (
    SELECT shipper_id, batch_no AS since
    FROM raw_shippers ANTI JOIN bad USING (batch_no)
    QUALIFY batch_no = min(batch_no) OVER (PARTITION BY shipper_id)
), statuses AS (
    SELECT order_status_id, batch_no AS since
    FROM raw_order_statuses ANTI JOIN bad USING (batch_no)
    QUALIFY batch_no = min(batch_no) OVER (PARTITION BY order_status_id)
), remaining AS (
    SELECT order_id, product_id, batch_no AS new_batch_no, count(*) AS new_rows
    FROM raw_orders ANTI JOIN bad USING (batch_no)
    JOIN raw_order_items USING (batch_no, order_id)
    JOIN products USING (product_id) JOIN customers USING (customer_id)
    JOIN shippers USING (shipper_id) JOIN statuses USING (order_status_id)
    WHERE batch_no >= greatest(products.since, customers.since, shippers.since, statuses.since)
    GROUP BY order_id, product_id, batch_no
    QUALIFY batch_no = min(batch_no) OVER (PARTITION BY order_id, product_id)
), original AS (
    SELECT order_id, product_id, batch_no AS old_batch_no, count(*) AS old_rows
    FROM wide_fact
    GROUP BY ALL
)
SELECT order_id, product_id, old_batch_no, coalesce(old_rows, 0) AS old_rows, new_batch_no,
       coalesce(new_rows, 0) AS new_rows
FROM original FULL JOIN remaining USING (order_id, product_id)
WHERE old_batch_no IS DISTINCT FROM new_batch_no OR old_rows <> new_rows
