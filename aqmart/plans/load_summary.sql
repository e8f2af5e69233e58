WITH per_delivery AS (
    SELECT DISTINCT run_id, sensor_id, delivery_id, period_from FROM reading_deliveries
),
per_response AS (
    SELECT run_id, sensor_id, count(*) AS rows_received, min(period_from) AS first_period,
           max(period_from) AS last_period
    FROM per_delivery GROUP BY run_id, sensor_id
)
SELECT *, count(*) OVER (PARTITION BY run_id) AS sensors_in_run FROM per_response
