-- uses: fact_from_files, star_row_batches
SELECT table_name, count(batch_no) AS row_count,
       count(*) FILTER (batch_no = (SELECT max(batch_no) FROM batch_csv_lines)) AS last_batch_rows
FROM star_row_batches
GROUP BY table_name
