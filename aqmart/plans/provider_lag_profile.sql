WITH first_arrival AS (
    SELECT sensor_id, period_from, fetched_at AS first_fetched_at, run_id AS first_run_id,
           period_to AS first_period_to
    FROM (
        SELECT *, row_number() OVER (PARTITION BY sensor_id, period_from
                                     ORDER BY fetched_at, result_index, run_id) AS rn
        FROM reading_deliveries
    )
    WHERE rn = 1
),
lags AS (
    SELECT sensor_id, (epoch_us(first_fetched_at) - epoch_us(first_period_to)) / 3600000000.0 AS lag_h
    FROM first_arrival
)
SELECT sensor_id, count(*) AS readings, quantile_disc(lag_h, 0.5) AS median_lag_h, max(lag_h) AS max_lag_h,
       count(*) FILTER (WHERE lag_h > 9) / count(*) AS late_share
FROM lags GROUP BY sensor_id
