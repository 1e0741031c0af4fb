-- uses: raw_rows
WITH keyed AS (
    SELECT *, table_name IN ('raw_order_items', 'raw_product_categories') AS is_link,
           (content ->> json_keys(content)[1])::BIGINT AS key_1,
           if(is_link, content ->> json_keys(content)[2], NULL)::BIGINT AS key_2
    FROM raw_rows
)
SELECT table_name, batch_no, key_1, key_2, count(*) AS row_count,
       count(DISTINCT content) AS version_count
FROM keyed
WHERE key_1 IS NOT NULL AND (key_2 IS NOT NULL OR NOT is_link)
GROUP BY ALL
HAVING count(*) > 1
