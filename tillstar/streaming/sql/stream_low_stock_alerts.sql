-- uses: loaded_inventory
WITH readings AS (
    SELECT inventory_id, batch_no, product_id, quantity_available, reorder_level
    FROM loaded_inventory
    WHERE inventory_id IS NOT NULL AND quantity_available IS NOT NULL AND reorder_level IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY inventory_id, batch_no
        ORDER BY last_updated DESC NULLS LAST, quantity_available, reorder_level, product_id
    ) = 1
)
SELECT *, lag(quantity_available) OVER history AS previous_quantity
FROM readings
WINDOW history AS (PARTITION BY inventory_id ORDER BY batch_no)
QUALIFY quantity_available <= reorder_level
    AND (lag(quantity_available <= reorder_level) OVER history) IS NOT TRUE
