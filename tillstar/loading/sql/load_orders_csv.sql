-- uses: loadable
SELECT batch_no, longs[1] AS order_id, longs[2] AS customer_id, longs[3] AS order_status_id,
       longs[4] AS ship_address_id, longs[5] AS shipper_id, moments[6]::DATE AS order_date,
       moneys[7] AS total_amount
FROM loadable
WHERE table_name = 'orders'
