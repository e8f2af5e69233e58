WITH clock AS (
    SELECT greatest((SELECT max(fetched_at) FROM reading_deliveries), (SELECT max(fetched_at) FROM api_responses)) - INTERVAL 24 HOUR AS cutoff
),
parsed AS (
    SELECT *, max(fetched_at) OVER (PARTITION BY run_id) AS complete_at, CASE WHEN json_valid(body) AND json_type(body) = 'OBJECT' THEN json(body) END AS j
    FROM api_responses
),
listed AS (
    SELECT response_id, run_id, sensor_id, fetched_at, complete_at, source_url,
           CASE WHEN json_type(j, '$.results') = 'ARRAY' THEN json_extract(j, '$.results[*]') END AS results
    FROM parsed
    WHERE http_status = 200 AND j IS NOT NULL
),
elements AS (
    SELECT response_id, run_id, sensor_id, fetched_at, complete_at, source_url,
           unnest(results) AS e, generate_subscripts(results, 1) - 1 AS result_index
    FROM listed
    WHERE results IS NOT NULL AND len(results) > 0
),
typed AS (
    SELECT response_id, CAST(result_index AS INTEGER) AS result_index, sensor_id,
           TRY_CAST(json_extract_string(e, '$.period.datetimeFrom.utc') AS TIMESTAMPTZ) AS period_from,
           TRY_CAST(json_extract_string(e, '$.period.datetimeTo.utc') AS TIMESTAMPTZ) AS period_to,
           json_extract_string(e, '$.period.interval') AS period_interval,
           TRY_CAST(round(TRY_CAST(json_extract_string(e, '$.value') AS DECIMAL(38,18)), 6) AS DECIMAL(12,6)) AS value,
           TRY_CAST(json_extract_string(e, '$.flagInfo.hasFlags') AS BOOLEAN) AS has_flags,
           TRY_CAST(round(TRY_CAST(json_extract_string(e, '$.coverage.percentComplete') AS DECIMAL(38,18)), 2) AS DECIMAL(5,2)) AS percent_complete,
           run_id, fetched_at, complete_at, source_url,
           json_extract_string(e, '$.value') IS NOT NULL AS has_value
    FROM elements
),
verdict AS (
    SELECT p.response_id, p.run_id, p.sensor_id,
           CASE WHEN p.http_status <> 200 THEN 'http_error'
                WHEN p.j IS NULL THEN 'not_json'
                WHEN bool_or(t.response_id IS NOT NULL AND (t.period_from IS NULL OR t.period_to IS NULL)) THEN 'missing_period'
                WHEN bool_or(t.response_id IS NOT NULL AND t.has_value AND t.value IS NULL) THEN 'value_overflow'
           END AS reason
    FROM parsed p
    LEFT JOIN typed t ON t.response_id = p.response_id
    GROUP BY p.response_id, p.run_id, p.sensor_id, p.http_status, p.j
),
outcomes AS (
    SELECT v.run_id,
           CASE WHEN bool_or(v.reason IS NOT NULL) THEN 'error' ELSE 'success' END AS status,
           count(*) AS sensors_polled
    FROM verdict v GROUP BY v.run_id
),
landed AS (
    SELECT CAST(4000000000000000000 + t.response_id * 1000000 + t.result_index AS BIGINT) AS delivery_id,
           t.run_id, t.sensor_id, t.result_index, t.period_from, t.period_to, t.period_interval, t.value,
           t.has_flags, t.percent_complete, t.fetched_at, t.source_url, t.complete_at
    FROM typed t JOIN outcomes o ON o.run_id = t.run_id AND o.status = 'success'
),
ordered AS (
    SELECT *,
        row_number() OVER (PARTITION BY state, sensor_id, period_from
                           ORDER BY fetched_at DESC, result_index DESC, run_id DESC) AS newest_first,
        first_value(run_id) OVER (PARTITION BY state, sensor_id, period_from
                                  ORDER BY fetched_at, result_index, run_id) AS first_run_id
    FROM (SELECT *, fetched_at AS complete_at FROM reading_deliveries UNION ALL SELECT * FROM landed)
    JOIN (VALUES ('old'), ('new')) AS states (state) ON state = 'new' OR complete_at <= (SELECT cutoff FROM clock)
),
raw AS (
    SELECT sensor_id, period_from, period_to, period_interval, value, has_flags, percent_complete,
           first_run_id AS run_id, fetched_at, source_url, state
    FROM ordered
    WHERE newest_first = 1
),
fact AS (
    SELECT r.sensor_id, s.parameter_name, s.location_id, r.period_from, r.period_to, r.value,
           r.has_flags, r.percent_complete, r.run_id, r.state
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
    SELECT state, location_id, parameter_name, measure_date, min(value) AS min_value, max(value) AS max_value,
           CASE WHEN count(value) > 0 THEN CAST(CAST(sign(sum(value)) * ((2 * abs(CAST(sum(value) * 1000000 AS HUGEINT)) + count(value)) // (2 * count(value))) AS DECIMAL(38,0)) * 0.000001 AS DECIMAL(12,6)) END AS avg_value,
           count(value) AS measurement_count
    FROM valid_local
    GROUP BY state, location_id, parameter_name, measure_date
)
SELECT location_id, parameter_name, measure_date,
       o.min_value AS old_min, n.min_value AS new_min, o.max_value AS old_max, n.max_value AS new_max,
       o.avg_value AS old_avg, n.avg_value AS new_avg, o.measurement_count AS old_count, n.measurement_count AS new_count
FROM (SELECT * FROM daily WHERE state = 'old') o
FULL JOIN (SELECT * FROM daily WHERE state = 'new') n USING (location_id, parameter_name, measure_date)
WHERE (o.min_value, o.max_value, o.avg_value, o.measurement_count) IS DISTINCT FROM (n.min_value, n.max_value, n.avg_value, n.measurement_count)
