SELECT sensor_id, (SELECT max(fetched_at) FROM fetch_runs) - INTERVAL 7 DAY AS datetime_from, (SELECT max(fetched_at) FROM fetch_runs) AS datetime_to,
       'https://aq-feed.example.org/v3/sensors/' || sensor_id || '/measurements?datetime_from='
       || strftime(((SELECT max(fetched_at) FROM fetch_runs) - INTERVAL 7 DAY) AT TIME ZONE 'UTC', '%Y-%m-%dT%H:%M:%SZ')
       || '&datetime_to=' || strftime((SELECT max(fetched_at) FROM fetch_runs) AT TIME ZONE 'UTC', '%Y-%m-%dT%H:%M:%SZ') || '&limit=1000' AS url
FROM sensors
