-- uses: loadable, purchases
WITH wishes AS (
    SELECT longs[1] AS customer_id, longs[2] AS product_id, min(moments[3])::DATE AS wished_on
    FROM loadable
    WHERE table_name = 'customer_wishlist'
      AND longs[1] IS NOT NULL AND longs[2] IS NOT NULL AND moments[3] IS NOT NULL
    GROUP BY ALL
), waits AS (
    SELECT product_id, (
        SELECT min(order_date)
        FROM purchases p
        WHERE p.customer_id = w.customer_id AND p.product_id = w.product_id
          AND order_date >= wished_on
    ) - wished_on AS days
    FROM wishes w
)
SELECT product_id, count(*) AS wish_count, count(days) AS converted_count,
       count(days) / count(*) AS conversion_rate, avg(days) AS mean_wait_days
FROM waits
GROUP BY product_id
