-- uses: loadable, purchases
WITH reviews AS (
    SELECT longs[2] AS product_id, longs[3] AS customer_id, longs[4] AS rating,
           moments[6]::DATE AS review_date
    FROM loadable
    WHERE table_name = 'reviews' AND longs[1] IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY longs[1] ORDER BY batch_no DESC, product_id, customer_id, rating, review_date
    ) = 1
), checked AS (
    SELECT *, EXISTS (
        FROM purchases p
        WHERE p.customer_id = r.customer_id AND p.product_id = r.product_id
          AND order_date <= review_date
    ) AS is_verified
    FROM reviews r
    WHERE product_id IS NOT NULL AND rating BETWEEN 1 AND 5
)
SELECT product_id, count(*) AS review_count, avg(rating) AS mean_rating,
       count(*) FILTER (is_verified) AS verified_count,
       avg(rating) FILTER (is_verified) AS verified_mean_rating
FROM checked
GROUP BY product_id
