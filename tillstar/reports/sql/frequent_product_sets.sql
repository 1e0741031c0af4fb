-- uses: basket_members
WITH RECURSIVE baskets AS (
    SELECT count(DISTINCT order_id) AS total, greatest(5, total / 5000) AS needed
    FROM basket_members
), members AS (
    SELECT *
    FROM basket_members
    QUALIFY count(*) OVER (PARTITION BY product_id) >= (SELECT needed FROM baskets)
), held AS (
    SELECT order_id, [product_id] AS products FROM members
    UNION ALL
    SELECT order_id, list_append(products, product_id)
    FROM held JOIN members USING (order_id)
    WHERE product_id > products[-1]
    QUALIFY count(*) OVER (PARTITION BY products, product_id) >= (SELECT needed FROM baskets)
)
SELECT array_to_string(products, ',') AS product_ids, len(products)::INTEGER AS set_size,
       count(*) AS basket_count, count(*) / (SELECT total FROM baskets) AS support
FROM held
WHERE len(products) > 1
GROUP BY products
