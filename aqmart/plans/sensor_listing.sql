SELECT CAST(row_number() OVER (ORDER BY sensor_id, parameter_name, location_id, unit) AS INTEGER) AS rank_no,
       sensor_id, parameter_name, location_id, unit
FROM sensors
