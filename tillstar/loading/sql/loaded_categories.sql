-- uses: loadable
SELECT batch_no, longs[1] AS category_id, texts[2] AS name, texts[3] AS description
FROM loadable
WHERE table_name = 'categories'
