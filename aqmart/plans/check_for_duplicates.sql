WITH ordered AS (
    SELECT *,
        row_number() OVER (PARTITION BY sensor_id, period_from
                           ORDER BY fetched_at DESC, result_index DESC, run_id DESC) AS newest_first,
        first_value(run_id) OVER (PARTITION BY sensor_id, period_from
                                  ORDER BY fetched_at, result_index, run_id) AS first_run_id
    FROM reading_deliveries
),
raw AS (
    SELECT sensor_id, period_from, period_to, period_interval, value, has_flags, percent_complete,
           first_run_id AS run_id, fetched_at, source_url
    FROM ordered
    WHERE newest_first = 1
),
ledger AS (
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
latest_rows AS (
    SELECT * FROM raw
    WHERE run_id = (SELECT run_id FROM ledger WHERE status = 'success' ORDER BY fetched_at DESC, run_id DESC LIMIT 1)
)
SELECT 'check_for_duplicates' AS test_name,
       (SELECT count(*) FROM (SELECT sensor_id, period_from FROM latest_rows GROUP BY ALL HAVING count(*) > 1)) AS failed_rows,
       'Sensor and period start pairs that staging holds more than once.' AS message
