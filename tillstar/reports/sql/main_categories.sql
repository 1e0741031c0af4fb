-- Each product's lowest category in the first batch that gives it one.
SELECT product_id, first(category_id ORDER BY batch_no, category_id) AS category_id
FROM raw_product_categories
WHERE category_id IS NOT NULL
GROUP BY product_id
