-- uses: split_lines, batch_layouts
WITH widths AS (
    SELECT table_name, count(*)::INTEGER AS expected_fields FROM batch_layouts GROUP BY table_name
), lines AS (
    SELECT *, max(line_text) FILTER (line_no = 1)
                  OVER (PARTITION BY batch_no, table_name, file_no) AS header
    FROM split_lines JOIN widths USING (table_name)
    WHERE feed = 'batch'
)
SELECT batch_no, table_name, file_no, expected_fields,
       count(*) FILTER (line_no <> 1 AND NOT is_record) AS blank_lines,
       count(*) FILTER (is_record AND texts IS NULL) AS broken_lines,
       count(*) FILTER (is_record AND len(texts) < expected_fields) AS short_lines,
       count(*) FILTER (is_record AND len(texts) > expected_fields) AS long_lines,
       count(*) FILTER (is_record AND len(texts) = expected_fields) AS exact_lines,
       count(*) FILTER (line_no <> 1 AND line_text = header) AS repeated_headers
FROM lines
GROUP BY ALL
