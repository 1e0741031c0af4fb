-- uses: loadable
SELECT batch_no, longs[1] AS address_id, longs[2] AS customer_id, texts[3] AS line1,
       texts[4] AS line2, texts[5] AS city, texts[6] AS state, texts[7] AS postal_code,
       texts[8] AS country, flags[9] AS is_default
FROM loadable
WHERE table_name = 'addresses'
