-- uses: sold_lines
WITH revenues AS (
    SELECT product_id, sum(amount) AS revenue FROM sold_lines GROUP BY product_id HAVING revenue > 0
), ranked AS (
    SELECT *, row_number() OVER ranking AS product_rank,
           sum(revenue) OVER ranking AS cumulative_revenue, sum(revenue) OVER () AS whole
    FROM revenues
    WINDOW ranking AS (ORDER BY revenue DESC, product_id)
)
SELECT * EXCLUDE (whole), cumulative_revenue / whole AS cumulative_share,
       CASE WHEN (cumulative_revenue - revenue) * 100 < whole * 80 THEN 'A'
            WHEN (cumulative_revenue - revenue) * 100 < whole * 95 THEN 'B'
            ELSE 'C' END AS abc_class
FROM ranked
