WITH prices AS (
    SELECT product_id, batch_no AS price_batch_no, min(base_price) AS base_price
    FROM raw_products
    WHERE base_price IS NOT NULL AND product_id IS NOT NULL
    GROUP BY product_id, batch_no
)
SELECT order_id, l.product_id, quantity, unit_price, batch_no, price_batch_no, base_price,
       (quantity::DECIMAL(20, 0) * base_price)::DECIMAL(38, 2) AS list_amount,
       (quantity::DECIMAL(20, 0) * (base_price - unit_price))::DECIMAL(38, 2) AS discount_amount
FROM raw_order_items l
ASOF LEFT JOIN prices p ON l.product_id = p.product_id AND batch_no >= price_batch_no
