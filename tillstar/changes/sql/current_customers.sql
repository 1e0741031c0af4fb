-- uses: customer_versions
-- The upserted customer dimension, without its surrogate key.
WITH writes AS (
    SELECT *
    FROM customer_versions
    QUALIFY (first_name, last_name, email, phone, date_joined) IS DISTINCT FROM
        lag((first_name, last_name, email, phone, date_joined))
        OVER (PARTITION BY customer_id ORDER BY batch_no)
)
SELECT customer_id, first_name, last_name, email, phone, date_joined AS join_date,
       min(batch_no) OVER customer AS first_batch_no, batch_no AS changed_batch_no,
       count(*) OVER customer - 1 AS update_count
FROM writes
WINDOW customer AS (PARTITION BY customer_id)
QUALIFY batch_no = max(batch_no) OVER customer
