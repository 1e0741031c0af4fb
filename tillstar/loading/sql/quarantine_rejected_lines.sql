-- uses: judged_records
SELECT batch_no, table_name, file_no, line_text, reason, failed_columns
FROM judged_records
WHERE feed = 'batch' AND reason IS NOT NULL
