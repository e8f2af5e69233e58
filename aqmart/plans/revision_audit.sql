WITH versions AS (
    SELECT sensor_id, period_from, value, has_flags, percent_complete,
           min((fetched_at, result_index, run_id)) AS first_o, max((fetched_at, result_index, run_id)) AS last_o
    FROM reading_deliveries GROUP BY ALL
),
per_key AS (
    SELECT sensor_id, period_from, count(*) AS versions,
           arg_min((value, has_flags), first_o) AS a, arg_max((value, has_flags), last_o) AS z,
           min(first_o) AS fo, max(last_o) AS lo
    FROM versions GROUP BY ALL
)
SELECT sensor_id, period_from, a[1] AS first_value, z[1] AS final_value, a[2] AS first_flags, z[2] AS final_flags,
       versions, fo[3] AS first_run_id, lo[3] AS last_run_id
FROM per_key WHERE versions > 1
