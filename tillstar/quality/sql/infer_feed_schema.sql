-- uses: split_lines, dirty_records
WITH first_headers AS (
    SELECT table_name, texts
    FROM split_lines
    WHERE feed = 'dirty' AND line_no = 1
    QUALIFY file_no = min(file_no) OVER (PARTITION BY table_name)
), names AS (
    SELECT table_name, generate_subscripts(texts, 1)::INTEGER AS column_position,
           unnest(texts) AS column_name
    FROM first_headers
), fields AS (
    SELECT table_name, generate_subscripts(texts, 1) AS column_position, unnest(texts) AS text,
           unnest(longs) AS long, unnest(moments) AS moment
    FROM dirty_records
), readings AS (
    SELECT false AS cleaned, * FROM fields WHERE text <> ''
    UNION ALL
    SELECT true, * FROM fields WHERE text NOT IN ('', 'N/A', 'unknown', '###')
), types AS (
    SELECT table_name, column_position, cleaned, count(*) AS filled, CASE
        WHEN bool_and(long IS NOT NULL AND text NOT LIKE '%.%') THEN 'integer'
        WHEN bool_and(regexp_full_match(text, '[+-]?\d+(\.\d+)?')) THEN 'number'
        WHEN bool_and(moment IS NOT NULL AND length(text) = 10) THEN 'date'
        WHEN bool_and(moment IS NOT NULL) THEN 'timestamp'
        WHEN bool_and(lower(text) IN ('true', 'false')) THEN 'boolean'
    END AS type
    FROM readings
    GROUP BY ALL
)
SELECT table_name, names.column_position, column_name,
       coalesce(max(filled) FILTER (NOT cleaned), 0) AS value_count,
       coalesce(max(type) FILTER (NOT cleaned), 'text') AS inferred_type,
       coalesce(max(type) FILTER (cleaned), 'text') AS cleaned_type
FROM names LEFT JOIN types USING (table_name, column_position)
GROUP BY ALL
