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
),
checks AS (
    SELECT 'dim_location_has_rows' AS test_name,
           CASE WHEN EXISTS (SELECT 1 FROM sites) THEN 0 ELSE 1 END AS failed_rows,
           'No station is known.' AS message
    UNION ALL SELECT 'dim_parameter_has_rows', CASE WHEN EXISTS (SELECT 1 FROM pollutants) THEN 0 ELSE 1 END,
           'No pollutant is known.'
    UNION ALL SELECT 'dim_sensor_has_rows', CASE WHEN EXISTS (SELECT 1 FROM sensors) THEN 0 ELSE 1 END,
           'No sensor is known.'
    UNION ALL SELECT 'dim_parameter_limits_has_rows', CASE WHEN EXISTS (SELECT 1 FROM limit_rules) THEN 0 ELSE 1 END,
           'No limit rule is known.'
    UNION ALL SELECT 'parameter_values_raw_has_rows', CASE WHEN EXISTS (SELECT 1 FROM raw) THEN 0 ELSE 1 END,
           'Staging has no readings.'
    UNION ALL SELECT 'check_for_duplicates',
           (SELECT count(*) FROM (SELECT sensor_id, period_from FROM latest_rows GROUP BY ALL HAVING count(*) > 1)),
           'Sensor and period start pairs that staging holds more than once.'
    UNION ALL SELECT 'concentrations_reasonable', (SELECT count(*) FROM latest_rows WHERE value < 0),
           'Readings below zero in the latest successful run.'
    UNION ALL SELECT 'max_min_not_null', (SELECT count(*) FROM daily WHERE min_value IS NULL OR max_value IS NULL),
           'Daily rows without a minimum or a maximum.'
    UNION ALL SELECT 'no_of_exceedances_not_null', (SELECT count(*) FROM verdicts WHERE no_of_exceedances IS NULL),
           'Verdicts without an exceedance count.'
),
report AS (
    SELECT (SELECT max(fetched_at) FROM fetch_runs) AS test_run_at, test_name,
           CASE WHEN failed_rows = 0 THEN 'passed' ELSE 'failed' END AS status,
           CAST(failed_rows AS BIGINT) AS failed_rows, message
    FROM checks
)
SELECT CAST(count(*) FILTER (WHERE status = 'failed') AS BIGINT) AS failed_checks,
       count(*) FILTER (WHERE status = 'failed') = 0 AS ok
FROM report
