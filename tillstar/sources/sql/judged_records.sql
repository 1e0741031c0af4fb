-- uses: split_lines, field_fits, batch_layouts
-- The records of both feeds, judged by the batch layout of their table's name.
WITH failures AS (
    SELECT feed, batch_no, table_name, file_no, line_no,
           string_agg(column_name, ',' ORDER BY column_position) AS failed_columns
    FROM field_fits JOIN batch_layouts USING (table_name, column_position)
    WHERE NOT list_contains(kinds, kind)
    GROUP BY ALL
)
SELECT r.*, failed_columns,
       CASE WHEN texts IS NULL THEN 'broken_line'
            WHEN failed_columns IS NOT NULL THEN 'invalid_value' END AS reason
FROM split_lines r
LEFT JOIN failures f
    ON r.feed = f.feed AND r.batch_no IS NOT DISTINCT FROM f.batch_no
    AND r.table_name = f.table_name AND r.file_no = f.file_no AND r.line_no = f.line_no
WHERE is_record AND r.table_name IN (SELECT table_name FROM batch_layouts)
