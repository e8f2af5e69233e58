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
),
marked AS (
    SELECT *, run_id IN (SELECT first_run_id FROM first_arrival) AS brings FROM ledger
),
-- Runs without news between the same two runs with news form one series.
series AS (
    SELECT *, count(*) FILTER (WHERE brings) OVER (ORDER BY fetched_at, run_id) AS series FROM marked
)
SELECT arg_min(run_id, (fetched_at, run_id)) AS first_run_id, arg_max(run_id, (fetched_at, run_id)) AS last_run_id,
       min(fetched_at) AS first_fetched_at, max(fetched_at) AS last_fetched_at,
       count(*) AS run_count, count(*) FILTER (WHERE status = 'error') AS error_count,
       max((fetched_at, run_id)) = (SELECT max((fetched_at, run_id)) FROM ledger) AS ongoing
FROM series
WHERE NOT brings
GROUP BY series
HAVING count(*) >= 2
