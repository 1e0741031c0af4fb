-- uses: wide_fact
SELECT product_name, product_id, sum(amount) AS revenue
FROM wide_fact
GROUP BY product_name, product_id
ORDER BY revenue DESC NULLS LAST, product_name NULLS LAST, product_id
LIMIT 10
