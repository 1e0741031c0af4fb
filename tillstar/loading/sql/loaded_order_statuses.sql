-- uses: loadable
SELECT batch_no, longs[1] AS order_status_id, texts[2] AS status_name, texts[3] AS description
FROM loadable
WHERE table_name = 'order_statuses'
