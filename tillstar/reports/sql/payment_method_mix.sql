WITH payments AS (
    SELECT date_trunc('month', payment_date)::DATE AS month_start, amount,
           nullif(translate(trim(payment_method, ' '), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ',
                            'abcdefghijklmnopqrstuvwxyz'), '') AS method,
           lower(trim(status, ' ')) AS state
    FROM raw_payments
    WHERE payment_id IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY payment_id
        ORDER BY batch_no DESC, order_id, payment_method, payment_date, amount, status
    ) = 1
), mix AS (
    SELECT month_start, method AS payment_method, count(*) AS payment_count,
           coalesce(sum(amount) FILTER (state = 'captured'), 0) AS captured_amount,
           coalesce(sum(amount) FILTER (state = 'refunded'), 0) AS refunded_amount
    FROM payments
    GROUP BY ALL
)
SELECT *, captured_amount / nullif(sum(captured_amount) OVER (PARTITION BY month_start), 0)
              AS captured_share
FROM mix
