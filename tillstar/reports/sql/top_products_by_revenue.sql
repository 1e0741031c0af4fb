-- uses: wide_fact
SELECT product_name, sum(amount) AS revenue
FROM wide_fact
GROUP BY product_name
ORDER BY revenue DESC NULLS LAST, product_name NULLS LAST
LIMIT 10
