-- uses: judged_records, batch_layouts
WITH files AS (
    SELECT batch_no, table_name, count(DISTINCT file_no) AS files
    FROM batch_csv_lines
    GROUP BY ALL
), records AS (
    SELECT batch_no, table_name, count(*) AS records, count(reason) AS rejects
    FROM judged_records
    WHERE feed = 'batch'
    GROUP BY ALL
), gaps AS (
    SELECT batch_no, table_name, count(*) AS gaps
    FROM judged_records JOIN batch_layouts USING (table_name)
    WHERE feed = 'batch' AND reason IS NULL
      AND (texts[column_position] IS NULL OR texts[column_position] = '' AND kind <> 'text')
    GROUP BY ALL
), expected AS (
    SELECT batch_no, unnest((SELECT list(DISTINCT table_name) FROM batch_layouts)) AS table_name
    FROM (SELECT DISTINCT batch_no FROM batch_csv_lines)
)
SELECT batch_no, table_name, coalesce(files, 0) AS file_count, coalesce(records, 0) AS record_count,
       coalesce(records - rejects, 0) AS loaded_count, coalesce(rejects, 0) AS rejected_count,
       coalesce(gaps, 0) AS null_count
FROM expected
LEFT JOIN files USING (batch_no, table_name)
LEFT JOIN records USING (batch_no, table_name)
LEFT JOIN gaps USING (batch_no, table_name)
