-- uses: sold_lines, main_categories
SELECT category_id,
       (row_number() OVER (category ORDER BY sum(amount) DESC, product_id))::INTEGER
           AS product_rank,
       product_id, sum(amount) AS revenue,
       sum(amount) / nullif(sum(sum(amount)) OVER category, 0) AS category_share
FROM sold_lines LEFT JOIN main_categories USING (product_id)
GROUP BY category_id, product_id
WINDOW category AS (PARTITION BY category_id)
QUALIFY product_rank <= 10
