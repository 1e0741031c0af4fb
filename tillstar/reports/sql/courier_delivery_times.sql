-- uses: dirty_records
WITH ordered AS (
    SELECT longs[1] AS order_id, min(moments[2])::DATE AS ordered_on
    FROM dirty_records
    WHERE table_name = 'orders'
    GROUP BY ALL
), deliveries AS (
    SELECT DISTINCT longs[1], longs[2] AS order_id, texts[3], moments[4] AS delivered_at,
                    texts[5] AS courier
    FROM dirty_records
    WHERE table_name = 'deliveries' AND lower(texts[3]) = 'delivered'
), durations AS (
    SELECT courier, if(delivered_at >= ordered_on, delivered_at::DATE - ordered_on, NULL) AS days
    FROM deliveries LEFT JOIN ordered USING (order_id)
)
SELECT courier, count(*) AS delivery_count, count(days) AS timed_count, avg(days) AS mean_days,
       median(days) AS median_days, max(days)::INTEGER AS max_days
FROM durations
GROUP BY courier
