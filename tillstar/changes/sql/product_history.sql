WITH states AS (
    SELECT product_id, name, base_price, batch_no
    FROM raw_products
    WHERE product_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY product_id, batch_no ORDER BY name, base_price) = 1
), starts AS (
    SELECT *
    FROM states
    QUALIFY (name, base_price) IS DISTINCT FROM
        lag((name, base_price)) OVER (PARTITION BY product_id ORDER BY batch_no)
)
SELECT product_id, (row_number() OVER history)::INTEGER AS version_no, name, base_price,
       batch_no AS valid_from_batch, lead(batch_no) OVER history AS valid_to_batch,
       valid_to_batch IS NULL AS is_current
FROM starts
WINDOW history AS (PARTITION BY product_id ORDER BY batch_no)
