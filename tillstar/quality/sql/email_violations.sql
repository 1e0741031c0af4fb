SELECT batch_no, customer_id, email, if(address = '', 'missing', 'malformed') AS problem,
       count(*) AS row_count
FROM (SELECT *, trim(coalesce(email, ''), ' ') AS address FROM raw_customers)
WHERE len(string_split(address, '@')) <> 2 OR address NOT LIKE '_%@_%._%'
   OR regexp_matches(address, '[ \t\r\n]')
GROUP BY ALL
