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
SELECT l.run_id, l.fetched_at,
       (SELECT count(DISTINCT delivery_id) FROM reading_deliveries d WHERE d.run_id = l.run_id) AS row_count
FROM ledger l
WHERE l.status = 'success' AND l.run_id NOT IN (SELECT first_run_id FROM first_arrival)
