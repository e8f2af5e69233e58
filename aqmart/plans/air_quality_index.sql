WITH ordered AS (
    SELECT *,
        row_number() OVER (PARTITION BY sensor_id, period_from
                           ORDER BY fetched_at DESC, result_index DESC, run_id DESC) AS newest_first
    FROM reading_deliveries
),
fact AS (
    SELECT s.location_id, s.parameter_name, o.period_from, o.value, o.has_flags
    FROM ordered o
    JOIN sensors s ON s.sensor_id = o.sensor_id
    WHERE o.newest_first = 1
),
-- Upper bounds of index levels 1-5 per pollutant; above the fifth is level 6.
bands(parameter_name, b1, b2, b3, b4, b5) AS (
    VALUES ('pm25', 5, 15, 50, 90, 140),
           ('pm10', 15, 45, 120, 195, 270),
           ('o3', 60, 100, 120, 160, 180),
           ('no2', 10, 25, 60, 100, 150),
           ('so2', 20, 40, 125, 190, 275)
),
hourly AS (
    SELECT f.location_id, date_trunc('hour', f.period_from) AS hour_start, f.parameter_name,
           sum(f.value) AS s, count(f.value) AS n
    FROM fact f
    WHERE f.value IS NOT NULL AND f.has_flags IS NOT TRUE
      AND f.parameter_name IN (SELECT parameter_name FROM bands)
    GROUP BY ALL
),
rated AS (
    SELECT h.location_id, h.hour_start, h.parameter_name,
           CAST(sign(h.s) * ((2 * abs(CAST(h.s * 1000000 AS HUGEINT)) + h.n) // (2 * h.n)) AS DECIMAL(38,0)) * 0.000001 AS mean_value,
           b.*
    FROM hourly h JOIN bands b ON b.parameter_name = h.parameter_name
),
levels AS (
    SELECT location_id, hour_start, rated.parameter_name,
           CASE WHEN mean_value <= b1 THEN 1 WHEN mean_value <= b2 THEN 2 WHEN mean_value <= b3 THEN 3
                WHEN mean_value <= b4 THEN 4 WHEN mean_value <= b5 THEN 5 ELSE 6 END AS level
    FROM rated
)
SELECT location_id, hour_start, CAST(max(level) AS INTEGER) AS aqi_level,
       (['good', 'fair', 'moderate', 'poor', 'very_poor', 'extremely_poor'])[max(level)] AS aqi_band,
       arg_min(parameter_name, (-level, parameter_name)) AS dominant_parameter,
       CAST(count(*) AS BIGINT) AS pollutants_rated
FROM levels
GROUP BY location_id, hour_start
