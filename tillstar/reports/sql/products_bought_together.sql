-- uses: basket_members
WITH members AS (
    SELECT *, count(*) OVER (PARTITION BY product_id) AS orders FROM basket_members
)
SELECT a.product_id,
       (row_number() OVER (PARTITION BY a.product_id ORDER BY count(*) DESC, b.product_id))::INTEGER
           AS companion_rank,
       b.product_id AS companion_id, count(*) AS pair_orders, count(*) / a.orders AS confidence,
       confidence / (b.orders / (SELECT count(DISTINCT order_id) FROM basket_members)) AS lift
FROM members a JOIN members b ON a.order_id = b.order_id AND a.product_id <> b.product_id
GROUP BY a.product_id, b.product_id, a.orders, b.orders
HAVING count(*) >= 2
QUALIFY companion_rank <= 5
