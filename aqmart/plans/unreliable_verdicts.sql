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
-- Every reading once as it stands, reliable ones a second time.
readings AS (
    SELECT 'all' AS side, location_id, parameter_name, year, day, period_from, value FROM buckets
    UNION ALL
    SELECT 'reliable', location_id, parameter_name, year, day, period_from, value FROM buckets
    WHERE value IS NOT NULL AND has_flags IS NOT TRUE AND percent_complete >= 75
),
days AS (
    SELECT side, location_id, parameter_name, year, day, sum(value) AS s, count(value) AS n
    FROM readings
    GROUP BY ALL
    HAVING side = 'all' OR count(DISTINCT hour(period_from)) >= 18
),
years AS (
    SELECT side, location_id, parameter_name, year, sum(value) AS s, count(value) AS n FROM readings GROUP BY ALL
),
counts AS (
    SELECT side, location_id, b.parameter_name, averaging_period, year, limit_value, allowed_exceedances_per_year AS allowed,
           count(*) FILTER (WHERE value > limit_value) AS n
    FROM readings b JOIN rules r ON r.parameter_name = b.parameter_name AND averaging_period = '1_hour' GROUP BY ALL
    UNION ALL
    SELECT side, location_id, d.parameter_name, averaging_period, year, limit_value, allowed_exceedances_per_year,
           count(*) FILTER (WHERE s > limit_value * d.n)
    FROM days d JOIN rules r ON r.parameter_name = d.parameter_name AND averaging_period = '24_hours' GROUP BY ALL
    UNION ALL
    SELECT side, location_id, y.parameter_name, averaging_period, year, limit_value, allowed_exceedances_per_year,
           CASE WHEN s > limit_value * y.n THEN 1 ELSE 0 END
    FROM years y JOIN rules r ON r.parameter_name = y.parameter_name AND averaging_period = '1_year'
),
judged AS (
    SELECT *, CASE WHEN allowed IS NULL AND n > 0 THEN 'annual_mean_exceeded' WHEN allowed IS NULL THEN 'within_limits'
                   WHEN n > allowed THEN 'allowance_exceeded' ELSE 'within_limits' END AS result
    FROM counts
    WHERE location_id IN (SELECT location_id FROM sites)
      AND parameter_name IN (SELECT parameter_name FROM pollutants)
)
SELECT a.location_id, a.parameter_name, a.averaging_period, a.year, a.limit_value,
       a.allowed AS allowed_exceedances_per_year, a.n AS all_count, r.n AS reliable_count,
       a.result AS all_result, r.result AS reliable_result
FROM (SELECT * FROM judged WHERE side = 'all') a
LEFT JOIN (SELECT * FROM judged WHERE side = 'reliable') r
  ON r.location_id = a.location_id AND r.parameter_name = a.parameter_name AND r.averaging_period = a.averaging_period
 AND r.year = a.year AND r.limit_value = a.limit_value AND r.allowed IS NOT DISTINCT FROM a.allowed
WHERE a.n IS DISTINCT FROM r.n OR a.result IS DISTINCT FROM r.result
