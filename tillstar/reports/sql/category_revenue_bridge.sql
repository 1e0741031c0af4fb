-- uses: placed_orders, sold_lines, main_categories
WITH product_years AS (
    SELECT product_id, year(order_date)::INTEGER AS year, sum(quantity) AS units,
           sum(amount) AS amount
    FROM sold_lines JOIN placed_orders USING (order_id)
    GROUP BY ALL
), compared AS (
    SELECT product_id, year, coalesce(n.units, 0) AS u1, coalesce(o.units, 0) AS u0,
           coalesce(n.amount, 0) AS r1, coalesce(o.amount, 0) AS r0,
           (u1 - u0) * (r0 * 100)::HUGEINT // nullif(u0, 0) * 0.01 AS volume
    FROM product_years n
    FULL JOIN (SELECT * REPLACE (year + 1 AS year) FROM product_years) o USING (product_id, year)
)
SELECT category_id, year, sum(r0) AS previous_revenue,
       sum(if(u1 > 0 AND u0 > 0, volume, 0)) AS volume_effect,
       sum(if(u1 > 0 AND u0 > 0, r1 - r0 - volume, 0)) AS price_effect,
       sum(if(u1 > 0 AND u0 <= 0, r1 - r0, 0)) AS gained_products_effect,
       sum(if(u1 <= 0, r1 - r0, 0)) AS lost_products_effect, sum(r1) AS revenue
FROM compared LEFT JOIN main_categories USING (product_id)
WHERE year BETWEEN 2021 AND (
    SELECT max(year(order_date)) FROM placed_orders WHERE year(order_date) <= 2029
)
GROUP BY category_id, year
