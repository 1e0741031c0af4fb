-- uses: dirty_records
SELECT longs[1] AS product_id, nullif(texts[4], '') AS stock_text, flags[4] AS in_stock,
       stock_text IS NOT NULL AND in_stock IS NULL AS is_invalid
FROM dirty_records
WHERE table_name = 'products'
