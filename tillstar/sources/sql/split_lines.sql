-- Every line of both feeds with its field texts, null if it is broken, read as each type in turn.
WITH lines AS (
    SELECT 'batch' AS feed, * FROM batch_csv_lines
    UNION ALL BY NAME
    SELECT 'dirty' AS feed, * FROM dirty_csv_lines
), fields AS (
    SELECT *, CASE
        WHEN regexp_full_match(line_text || ',', '( *("([^"]|"")*" *|[^", ][^,]*)?,)*')
        THEN regexp_extract_all(line_text || ',', '( *(?:"(?:[^"]|"")*" *|[^", ][^,]*)?),', 1)
    END AS padded
    FROM lines
), texts AS (
    SELECT * EXCLUDE (padded), [
        CASE WHEN field LIKE '"%' THEN replace(regexp_extract(field, '(?s)"(.*)"', 1), '""', '"')
             WHEN field NOT IN ('', '\N') THEN field END
        FOR field IN [trim(item, ' ') FOR item IN padded]
    ] AS texts
    FROM fields
), shaped AS (
    SELECT *,
        [if(regexp_full_match(t, '[+-]?\d+(\.\d+)?'), t, NULL) FOR t IN texts] AS numbers,
        [if(regexp_full_match(t, '\d{4}-\d\d-\d\d([ T]([01]\d|2[0-3])(:[0-5]\d){2}(\.\d{1,6})?)?')
            AND t NOT LIKE '0000%', t, NULL) FOR t IN texts] AS times
    FROM texts
)
SELECT * EXCLUDE (numbers, times),
       line_no <> 1 AND trim(line_text, ' ') <> '' AS is_record,
       [try_cast(try_cast(n AS DECIMAL(38, 0)) AS BIGINT) FOR n IN numbers] AS longs,
       [try_cast(try_cast(n AS DECIMAL(38, 2)) AS DECIMAL(12, 2)) FOR n IN numbers] AS moneys,
       [try_cast(t AS TIMESTAMP) FOR t IN times] AS moments,
       [CASE WHEN lower(t) IN ('true', 't', 'yes', 'y', 'on', '1') THEN true
             WHEN lower(t) IN ('false', 'f', 'no', 'n', 'off', '0') THEN false END
        FOR t IN texts] AS flags
FROM shaped
