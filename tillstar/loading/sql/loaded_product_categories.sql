-- uses: loadable
SELECT batch_no, longs[1] AS product_id, longs[2] AS category_id
FROM loadable
WHERE table_name = 'product_categories'
