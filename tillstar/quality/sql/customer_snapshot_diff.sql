-- uses: customer_versions
WITH batches AS (
    SELECT batch_no, lead(batch_no) OVER (ORDER BY batch_no) AS next_batch_no
    FROM (SELECT DISTINCT batch_no FROM raw_customers)
), previous AS (
    SELECT v.* REPLACE (next_batch_no AS batch_no)
    FROM customer_versions v JOIN batches USING (batch_no)
    WHERE next_batch_no IS NOT NULL
), compared AS (
    SELECT batch_no, customer_id,
           CASE WHEN p.customer_id IS NULL THEN 'added'
                WHEN v.customer_id IS NULL THEN 'removed' ELSE 'changed' END AS change_type,
           concat_ws(',', if(v.first_name IS DISTINCT FROM p.first_name, 'first_name', NULL),
                          if(v.last_name IS DISTINCT FROM p.last_name, 'last_name', NULL),
                          if(v.email IS DISTINCT FROM p.email, 'email', NULL),
                          if(v.phone IS DISTINCT FROM p.phone, 'phone', NULL),
                          if(v.date_joined IS DISTINCT FROM p.date_joined, 'date_joined', NULL))
               AS differences
    FROM customer_versions v FULL JOIN previous p USING (batch_no, customer_id)
)
SELECT batch_no, customer_id, change_type,
       if(change_type = 'changed', differences, NULL) AS changed_columns
FROM compared
WHERE change_type <> 'changed' OR differences <> ''
