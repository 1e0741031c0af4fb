-- uses: loadable
SELECT batch_no, longs[1] AS customer_id, texts[2] AS first_name, texts[3] AS last_name,
       texts[4] AS email, texts[5] AS phone, moments[6]::DATE AS date_joined
FROM loadable
WHERE table_name = 'customers'
