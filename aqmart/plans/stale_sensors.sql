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
latest AS (SELECT sensor_id, max(period_to) AS last_period_to FROM raw GROUP BY sensor_id)
SELECT s.sensor_id, s.location_id, s.parameter_name, l.last_period_to,
       (epoch_us((SELECT max(fetched_at) FROM fetch_runs)) - epoch_us(l.last_period_to)) / 3600000000.0 AS hours_since
FROM sensors s LEFT JOIN latest l ON l.sensor_id = s.sensor_id
WHERE l.last_period_to IS NULL OR l.last_period_to < (SELECT max(fetched_at) FROM fetch_runs) - INTERVAL 24 HOUR
