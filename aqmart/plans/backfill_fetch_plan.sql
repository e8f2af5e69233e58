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
intervals AS (
    SELECT sensor_id, arg_max(period_interval, (n, period_interval)) AS period_interval
    FROM (SELECT sensor_id, period_interval, count(*) AS n FROM raw WHERE period_interval IS NOT NULL GROUP BY ALL)
    GROUP BY sensor_id
),
widths AS (
    SELECT s.sensor_id,
           coalesce(CAST(split_part(i.period_interval, ':', 1) AS INTEGER) * 60
                    + CAST(split_part(i.period_interval, ':', 2) AS INTEGER), 60) * 1000 AS minutes
    FROM sensors s LEFT JOIN intervals i ON i.sensor_id = s.sensor_id
),
clock AS (SELECT max(fetched_at) AS now FROM fetch_runs)
SELECT w.sensor_id, CAST(k AS INTEGER) AS slice,
       c.now - INTERVAL 7 DAY + to_minutes(CAST(k * w.minutes AS BIGINT)) AS datetime_from,
       least(c.now - INTERVAL 7 DAY + to_minutes(CAST((k + 1) * w.minutes AS BIGINT)), c.now) AS datetime_to
FROM widths w, clock c,
     LATERAL (SELECT unnest(generate_series(0, CAST(ceil(7 * 1440 / w.minutes) AS BIGINT) - 1)) AS k)
