-- uses: order_calendar
SELECT d.actual_date, d.order_count, median(b.order_count) AS usual_count,
       (d.order_count - usual_count) / sqrt(greatest(usual_count, 1)) AS deviations
FROM order_calendar d
JOIN order_calendar b
    ON b.day_name = d.day_name AND b.actual_date BETWEEN d.actual_date - 56 AND d.actual_date - 1
WHERE d.actual_date <= (SELECT max(actual_date) FROM order_calendar WHERE order_count > 0)
GROUP BY d.actual_date, d.order_count
HAVING count(*) = 8 AND abs(deviations) > 4
