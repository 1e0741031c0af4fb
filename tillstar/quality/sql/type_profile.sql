-- uses: dirty_records, dirty_layouts
WITH fields AS (
    SELECT table_name, column_name, kind, coalesce(texts[column_position], '') = '' AS is_null,
           CASE kind WHEN 'long' THEN longs[column_position] IS NOT NULL
                     WHEN 'money' THEN moneys[column_position] IS NOT NULL
                     WHEN 'boolean' THEN flags[column_position] IS NOT NULL
                     ELSE moments[column_position] IS NOT NULL END AS is_valid
    FROM dirty_records JOIN dirty_layouts USING (table_name)
    WHERE kind <> 'text'
)
SELECT table_name, column_name, kind AS declared_type, count(*) FILTER (is_null) AS null_count,
       count(*) FILTER (is_valid) AS valid_count,
       count(*) FILTER (NOT is_null AND NOT is_valid) AS invalid_count,
       valid_count / nullif(valid_count + invalid_count, 0) AS valid_rate
FROM fields
GROUP BY table_name, column_name, kind
