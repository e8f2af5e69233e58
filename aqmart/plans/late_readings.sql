WITH ledger AS (
    SELECT run_id, status, fetched_at, datetime_from, datetime_to, source_name, message
    FROM (
        SELECT *, row_number() OVER (
            PARTITION BY run_id
            ORDER BY event_at DESC,
                     CASE status WHEN 'error' THEN 3 WHEN 'success' THEN 2 WHEN 'running' THEN 1 ELSE 0 END DESC
        ) AS rn
        FROM fetch_runs
    )
    WHERE rn = 1
),
first_arrival AS (
    SELECT sensor_id, period_from, fetched_at AS first_fetched_at, run_id AS first_run_id,
           period_to AS first_period_to
    FROM (
        SELECT *, row_number() OVER (PARTITION BY sensor_id, period_from
                                     ORDER BY fetched_at, result_index, run_id) AS rn
        FROM reading_deliveries
    )
    WHERE rn = 1
)
SELECT f.sensor_id, f.period_from, f.first_fetched_at, f.first_run_id,
       (epoch_us(f.first_fetched_at) - epoch_us(f.first_period_to)) / 3600000000.0 AS lag_h
FROM first_arrival f
LEFT JOIN ledger l ON l.run_id = f.first_run_id
WHERE (epoch_us(l.datetime_to) - epoch_us(l.datetime_from)) / 3600000000.0 > 36
   OR (epoch_us(f.first_fetched_at) - epoch_us(f.first_period_to)) / 3600000000.0 > 36
