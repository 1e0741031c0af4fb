-- uses: loadable
SELECT batch_no, longs[1] AS shipper_id, texts[2] AS name, texts[3] AS phone,
       texts[4] AS tracking_url_template
FROM loadable
WHERE table_name = 'shippers'
