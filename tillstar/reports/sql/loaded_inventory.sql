-- uses: loadable
SELECT batch_no, longs[1] AS inventory_id, longs[2] AS product_id, longs[3] AS quantity_available,
       longs[4] AS reorder_level, moments[5] AS last_updated
FROM loadable
WHERE table_name = 'inventory'
