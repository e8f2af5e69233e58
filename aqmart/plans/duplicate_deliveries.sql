SELECT 'repeated_write' AS kind, delivery_id, any_value(run_id) AS run_id, any_value(sensor_id) AS sensor_id,
       any_value(period_from) AS period_from, count(*) AS occurrences
FROM reading_deliveries GROUP BY delivery_id HAVING count(*) > 1
UNION ALL
SELECT 'repeated_in_response', NULL, run_id, sensor_id, period_from, count(DISTINCT delivery_id)
FROM reading_deliveries GROUP BY run_id, sensor_id, period_from HAVING count(DISTINCT delivery_id) > 1
