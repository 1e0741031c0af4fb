-- uses: judged_records
SELECT batch_no, table_name, file_no, count(*) AS record_count, count(reason) AS rejected_count,
       min(line_no) FILTER (reason IS NOT NULL) AS first_rejected_line,
       rejected_count / record_count AS reject_rate, rejected_count * 100 > record_count AS is_alert
FROM judged_records
WHERE feed = 'batch'
GROUP BY batch_no, table_name, file_no
