-- Each batch's version of each customer.
SELECT *
FROM raw_customers
WHERE customer_id IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY batch_no, customer_id ORDER BY first_name, last_name, email, phone, date_joined
) = 1
