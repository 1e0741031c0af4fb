-- uses: rfm_measures
SELECT *,
       (1 + 5 * (rank() OVER (ORDER BY recency_days DESC) - 1) // count(*) OVER ())::INTEGER
           AS recency_score,
       (1 + 5 * (rank() OVER (ORDER BY order_count) - 1) // count(*) OVER ())::INTEGER
           AS frequency_score,
       (1 + 5 * (rank() OVER (ORDER BY order_value) - 1) // count(*) OVER ())::INTEGER
           AS value_score
FROM rfm_measures
