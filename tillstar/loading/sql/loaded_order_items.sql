-- uses: loadable
SELECT batch_no, longs[1] AS order_id, longs[2] AS product_id, longs[3] AS quantity,
       moneys[4] AS unit_price
FROM loadable
WHERE table_name = 'order_items'
