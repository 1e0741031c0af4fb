SELECT batch_no, product_id, category_id, count(*) AS copy_count
FROM raw_product_categories
GROUP BY ALL
