SELECT run_id, sensor_id, count(DISTINCT delivery_id) AS row_count, max(period_to) AS last_period,
       max(fetched_at) AS fetched_at
FROM reading_deliveries GROUP BY run_id, sensor_id HAVING count(DISTINCT delivery_id) >= 1000
