-- uses: split_lines
-- Every filled field of an unbroken record, with the kinds of column that it is valid for.
SELECT feed, batch_no, table_name, file_no, line_no, column_position,
       ['text', if(long IS NULL, '', 'long'), if(money IS NULL, '', 'money'),
        if(moment IS NULL, '', 'date'), if(moment IS NULL, '', 'timestamp'),
        if(flag IS NULL, '', 'boolean')] AS kinds
FROM (
    SELECT feed, batch_no, table_name, file_no, line_no,
           generate_subscripts(texts, 1) AS column_position, unnest(texts) AS text,
           unnest(longs) AS long, unnest(moneys) AS money, unnest(moments) AS moment,
           unnest(flags) AS flag
    FROM split_lines
    WHERE is_record
)
WHERE text <> ''
