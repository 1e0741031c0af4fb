-- uses: raw_rows
SELECT table_name, batch_no, column_name, count(*) AS row_count,
       count(*) FILTER ((content ->> column_name) IS NULL) AS null_count,
       count(*) FILTER (trim(content ->> column_name, ' ') = '') AS blank_count,
       null_count / row_count AS null_rate
FROM (SELECT *, unnest(json_keys(content)) AS column_name FROM raw_rows)
WHERE column_name <> 'batch_no'
GROUP BY table_name, batch_no, column_name
