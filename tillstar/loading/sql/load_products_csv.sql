-- uses: loadable
SELECT batch_no, longs[1] AS product_id, texts[2] AS name, texts[3] AS description,
       texts[4] AS sku, moneys[5] AS base_price, moments[6] AS created_at
FROM loadable
WHERE table_name = 'products'
