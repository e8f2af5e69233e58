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
buckets AS (
    SELECT *, CAST(year(period_from) AS INTEGER) AS year, CAST(period_from AS DATE) AS day FROM fact
),
rules AS (
    SELECT DISTINCT parameter_name, averaging_period, limit_value, allowed_exceedances_per_year
    FROM limit_rules
),
daily_sums AS (
    SELECT location_id, parameter_name, year, day, sum(value) AS value_sum, count(value) AS value_count
    FROM buckets
    GROUP BY location_id, parameter_name, year, day
),
hourly_counts AS (
    SELECT b.location_id, b.parameter_name, b.year, r.limit_value, r.allowed_exceedances_per_year,
           count(*) FILTER (WHERE b.value > r.limit_value) AS no_of_exceedances
    FROM buckets b
    JOIN rules r ON r.parameter_name = b.parameter_name AND r.averaging_period = '1_hour'
    GROUP BY ALL
),
daily_counts AS (
    SELECT d.location_id, d.parameter_name, d.year, r.limit_value, r.allowed_exceedances_per_year,
           count(*) FILTER (WHERE d.value_sum > r.limit_value * d.value_count) AS no_of_exceedances
    FROM daily_sums d
    JOIN rules r ON r.parameter_name = d.parameter_name AND r.averaging_period = '24_hours'
    GROUP BY ALL
),
annual_counts AS (
    SELECT y.location_id, y.parameter_name, y.year, r.limit_value, r.allowed_exceedances_per_year,
           CASE WHEN y.year_sum > r.limit_value * y.year_count THEN 1 ELSE 0 END AS no_of_exceedances
    FROM (SELECT location_id, parameter_name, year, sum(value) AS year_sum, count(value) AS year_count
          FROM buckets GROUP BY ALL) y
    JOIN rules r ON r.parameter_name = y.parameter_name AND r.averaging_period = '1_year'
),
verdicts AS (
    SELECT c.location_id, st.location_name, c.parameter_name, p.display_name AS parameter_display_name,
           p.default_unit AS unit, c.limit_value, c.averaging_period, c.year,
           CAST(c.no_of_exceedances AS BIGINT) AS no_of_exceedances, c.allowed_exceedances_per_year,
           CASE WHEN c.allowed_exceedances_per_year IS NULL AND c.no_of_exceedances > 0 THEN 'annual_mean_exceeded'
                WHEN c.allowed_exceedances_per_year IS NULL THEN 'within_limits'
                WHEN c.no_of_exceedances > c.allowed_exceedances_per_year THEN 'allowance_exceeded'
                ELSE 'within_limits' END AS result
    FROM (SELECT *, '1_hour' AS averaging_period FROM hourly_counts
          UNION ALL SELECT *, '24_hours' FROM daily_counts
          UNION ALL SELECT *, '1_year' FROM annual_counts) c
    JOIN sites st ON st.location_id = c.location_id
    JOIN pollutants p ON p.parameter_name = c.parameter_name
)
SELECT location_id, parameter_name, year, limit_value, allowed_exceedances_per_year, CAST(no_of_exceedances AS BIGINT) AS no_of_exceedances FROM annual_counts
