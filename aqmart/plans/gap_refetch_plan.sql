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
spans AS (
    SELECT sensor_id, period_from, period_to FROM raw WHERE sensor_id IN (SELECT sensor_id FROM sensors)
),
ends AS (
    SELECT sensor_id, min(period_from) AS lo, max(period_to) AS hi FROM spans GROUP BY sensor_id
),
-- A gap starts where a reading (or nothing yet) ends and no other reading goes on.
starts AS (
    SELECT DISTINCT s.sensor_id, s.period_to AS t
    FROM spans s
    WHERE s.period_from < s.period_to
    UNION
    SELECT sensor_id, lo FROM ends
),
next_start AS (
    SELECT st.sensor_id, st.t, n.period_from AS next_from
    FROM starts st
    ASOF LEFT JOIN (SELECT * FROM spans WHERE period_from < period_to) n
      ON n.sensor_id = st.sensor_id AND n.period_from >= st.t
),
reach AS (
    SELECT sensor_id, period_from,
           max(period_to) OVER (PARTITION BY sensor_id ORDER BY period_from) AS reached
    FROM spans WHERE period_from < period_to
),
last_reach AS (
    SELECT n.*, r.reached
    FROM next_start n
    ASOF LEFT JOIN reach r ON r.sensor_id = n.sensor_id AND r.period_from <= n.t
)
SELECT l.sensor_id, l.t AS datetime_from, coalesce(l.next_from, e.hi) AS datetime_to
FROM last_reach l
JOIN ends e ON e.sensor_id = l.sensor_id
WHERE coalesce(l.reached, l.t) <= l.t AND coalesce(l.next_from, e.hi) > l.t
