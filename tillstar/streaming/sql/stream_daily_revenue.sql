WITH versions AS (
    SELECT *
    FROM raw_orders
    WHERE order_id IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY order_id ORDER BY batch_no DESC, order_date, total_amount
    ) = 1
)
SELECT order_date, count(*) AS order_count, coalesce(sum(total_amount), 0) AS revenue
FROM versions
WHERE order_date IS NOT NULL
GROUP BY order_date
