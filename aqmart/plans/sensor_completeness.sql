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
intervals AS (
    SELECT sensor_id, arg_max(period_interval, (n, period_interval)) AS period_interval
    FROM (SELECT sensor_id, period_interval, count(*) AS n FROM raw WHERE period_interval IS NOT NULL GROUP BY ALL)
    GROUP BY sensor_id
)
SELECT r.sensor_id, CAST(r.period_from AS DATE) AS day, count(*) AS received,
       count(*) FILTER (WHERE r.value IS NOT NULL AND r.has_flags IS NOT TRUE) AS valid,
       count(*) FILTER (WHERE r.value IS NOT NULL AND r.has_flags IS NOT TRUE)
         / CASE i.period_interval WHEN '00:02:00' THEN 720.0 ELSE 24.0 END AS completeness
FROM raw r LEFT JOIN intervals i ON i.sensor_id = r.sensor_id
GROUP BY r.sensor_id, CAST(r.period_from AS DATE), i.period_interval
