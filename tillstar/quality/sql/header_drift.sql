-- uses: split_lines, batch_layouts
WITH declarations AS (
    SELECT table_name, list(column_name ORDER BY column_position) AS declared
    FROM batch_layouts
    GROUP BY table_name
), headers AS (
    SELECT feed, batch_no, table_name, file_no, coalesce(declared, []) AS declared,
           [lower(trim(name, ' "')) FOR name IN string_split(line_text, ',')] AS found
    FROM split_lines LEFT JOIN declarations USING (table_name)
    WHERE line_no = 1
), positions AS (
    SELECT *,
           unnest(generate_series(1, greatest(len(declared), len(found))))::INTEGER
               AS column_position
    FROM headers
)
SELECT feed, batch_no, table_name, file_no, column_position,
       declared[column_position] AS declared_name, found[column_position] AS header_name,
       CASE WHEN header_name IS NULL THEN 'missing'
            WHEN declared_name IS NULL THEN 'extra'
            WHEN list_contains(declared, header_name) THEN 'moved'
            ELSE 'renamed' END AS drift
FROM positions
WHERE declared_name IS DISTINCT FROM header_name
