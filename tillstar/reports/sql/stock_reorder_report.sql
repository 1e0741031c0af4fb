-- uses: loaded_inventory, loaded_order_items
WITH latest AS (
    SELECT DISTINCT * FROM loaded_inventory QUALIFY batch_no = max(batch_no) OVER ()
), stock AS (
    SELECT batch_no, product_id, sum(quantity_available)::BIGINT AS quantity_available,
           sum(reorder_level)::BIGINT AS reorder_level, max(last_updated) AS last_updated
    FROM latest
    WHERE product_id IS NOT NULL
    GROUP BY batch_no, product_id
)
SELECT product_id, quantity_available, reorder_level,
       reorder_level - quantity_available AS shortfall, last_updated,
       coalesce(sum(quantity), 0)::BIGINT AS units_ordered
FROM stock LEFT JOIN loaded_order_items USING (batch_no, product_id)
WHERE quantity_available <= reorder_level
GROUP BY ALL
