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
o3 AS (
    SELECT location_id, period_from AS t, value FROM fact WHERE parameter_name = 'o3' AND value IS NOT NULL
),
running AS (
    SELECT a.location_id, a.t, sum(b.value) AS w_sum, count(*) AS w_count
    FROM o3 a
    JOIN o3 b ON b.location_id = a.location_id
             AND b.t > a.t - INTERVAL 8 HOUR AND b.t <= a.t
    GROUP BY a.location_id, a.t, a.value
),
rules AS (
    SELECT DISTINCT limit_value, allowed_exceedances_per_year FROM limit_rules
    WHERE parameter_name = 'o3' AND averaging_period = '8_hours_max'
),
day_hits AS (
    SELECT r.location_id, CAST(r.t AS DATE) AS day, ru.limit_value, ru.allowed_exceedances_per_year,
           bool_or(r.w_count >= 6 AND r.w_sum > ru.limit_value * r.w_count) AS hit
    FROM running r CROSS JOIN rules ru
    GROUP BY ALL
)
SELECT location_id, CAST(year(day) AS INTEGER) AS year, limit_value, allowed_exceedances_per_year,
       CAST(count(*) FILTER (WHERE hit) AS BIGINT) AS no_of_exceedances
FROM day_hits
GROUP BY ALL
