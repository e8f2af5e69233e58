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
),
local AS (
    SELECT f.*, st.timezone, CAST(timezone(st.timezone, f.period_from) AS DATE) AS measure_date
    FROM fact f
    JOIN sites st ON st.location_id = f.location_id
),
valid_local AS (
    SELECT * FROM local WHERE value IS NOT NULL AND has_flags IS NOT TRUE
),
daily AS (
    SELECT location_id, parameter_name, measure_date, min(value) AS min_value, max(value) AS max_value,
           CASE WHEN count(value) > 0 THEN CAST(CAST(sign(sum(value)) * ((2 * abs(CAST(sum(value) * 1000000 AS HUGEINT)) + count(value)) // (2 * count(value))) AS DECIMAL(38,0)) * 0.000001 AS DECIMAL(12,6)) END AS avg_value,
           count(value) AS measurement_count
    FROM valid_local
    GROUP BY location_id, parameter_name, measure_date
)
SELECT location_id, parameter_name, measure_date, min(value) AS min_value, max(value) AS max_value,
       CASE WHEN count(value) > 0 THEN CAST(CAST(sign(sum(value)) * ((2 * abs(CAST(sum(value) * 1000000 AS HUGEINT)) + count(value)) // (2 * count(value))) AS DECIMAL(38,0)) * 0.000001 AS DECIMAL(12,6)) END AS avg_value, count(value) AS measurement_count,
       count(value) >= 18 AS sufficient
FROM valid_local
WHERE percent_complete >= 75
GROUP BY ALL
