WITH parsed AS (
    SELECT *, CASE WHEN json_valid(body) AND json_type(body) = 'OBJECT' THEN json(body) END AS j
    FROM api_responses
),
listed AS (
    SELECT response_id, run_id, sensor_id, fetched_at, source_url,
           CASE WHEN json_type(j, '$.results') = 'ARRAY' THEN json_extract(j, '$.results[*]') END AS results
    FROM parsed
    WHERE http_status = 200 AND j IS NOT NULL
),
elements AS (
    SELECT response_id, run_id, sensor_id, fetched_at, source_url,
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
           run_id, fetched_at, source_url,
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
           t.has_flags, t.percent_complete, t.fetched_at, t.source_url
    FROM typed t JOIN outcomes o ON o.run_id = t.run_id AND o.status = 'success'
)
SELECT response_id, result_index, sensor_id, period_from, period_to, period_interval, value, has_flags, percent_complete, run_id, fetched_at, source_url FROM typed
