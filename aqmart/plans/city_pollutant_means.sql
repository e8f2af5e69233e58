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
fact AS (
    SELECT r.sensor_id, s.parameter_name, s.location_id, r.period_from, r.period_to, r.value,
           r.has_flags, r.percent_complete, r.run_id
    FROM raw r
    JOIN sensors s ON s.sensor_id = r.sensor_id
)
SELECT f.location_id, st.location_name, f.parameter_name, CAST(sum(f.value) AS DOUBLE) / count(f.value) AS mean_value,
       count(f.value) AS readings
FROM fact f JOIN sites st ON st.location_id = f.location_id
WHERE f.value IS NOT NULL
GROUP BY ALL
