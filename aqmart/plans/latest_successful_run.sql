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
)
SELECT run_id, fetched_at FROM ledger WHERE status = 'success' ORDER BY fetched_at DESC, run_id DESC LIMIT 1
