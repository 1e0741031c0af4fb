-- uses: split_lines, judged_records, batch_layouts
WITH failures AS (
    SELECT table_name, unnest(string_split(failed_columns, ',')) AS column_name
    FROM judged_records
    WHERE feed = 'dirty'
), worst AS (
    SELECT table_name, column_name AS worst_column
    FROM failures JOIN batch_layouts USING (table_name, column_name)
    GROUP BY table_name, column_name, column_position
    QUALIFY row_number() OVER (PARTITION BY table_name ORDER BY count(*) DESC, column_position) = 1
), rejects AS (
    SELECT table_name, count(reason) AS rejects
    FROM judged_records
    WHERE feed = 'dirty'
    GROUP BY table_name
), tables AS (
    SELECT table_name, table_name IN (SELECT table_name FROM batch_layouts) AS has_layout,
           count(*) FILTER (is_record) AS record_count
    FROM split_lines
    WHERE feed = 'dirty'
    GROUP BY table_name
)
SELECT table_name, has_layout, record_count,
       if(has_layout, record_count - coalesce(rejects, 0), NULL) AS loaded_count,
       if(has_layout, coalesce(rejects, 0), NULL) AS rejected_count, worst_column
FROM tables
LEFT JOIN rejects USING (table_name)
LEFT JOIN worst USING (table_name)
