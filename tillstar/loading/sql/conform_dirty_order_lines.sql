-- uses: dirty_records
SELECT longs[1] AS order_id, longs[2] AS product_id, longs[4] AS quantity, moneys[3] AS unit_price,
       CASE
           WHEN texts[1] <> '' AND order_id IS NULL OR texts[2] <> '' AND product_id IS NULL
             OR texts[3] <> '' AND unit_price IS NULL OR texts[4] <> '' AND quantity IS NULL
               THEN 'invalid_value'
           WHEN order_id IS NULL OR product_id IS NULL OR quantity IS NULL OR unit_price IS NULL
               THEN 'missing_value'
           WHEN (order_id IN (SELECT longs[1] FROM dirty_records WHERE table_name = 'orders'))
               IS NOT TRUE THEN 'unknown_order'
           WHEN (product_id IN (SELECT longs[1] FROM dirty_records WHERE table_name = 'products'))
               IS NOT TRUE THEN 'unknown_product'
           ELSE 'ok'
       END AS verdict
FROM dirty_records
WHERE table_name = 'order_items'
