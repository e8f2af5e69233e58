SELECT 'dim_location_has_rows' AS test_name, CASE WHEN EXISTS (SELECT 1 FROM sites) THEN 0 ELSE 1 END AS failed_rows, 'No station is known.' AS message
UNION ALL SELECT 'dim_parameter_has_rows', CASE WHEN EXISTS (SELECT 1 FROM pollutants) THEN 0 ELSE 1 END, 'No pollutant is known.'
UNION ALL SELECT 'dim_sensor_has_rows', CASE WHEN EXISTS (SELECT 1 FROM sensors) THEN 0 ELSE 1 END, 'No sensor is known.'
UNION ALL SELECT 'dim_parameter_limits_has_rows', CASE WHEN EXISTS (SELECT 1 FROM limit_rules) THEN 0 ELSE 1 END, 'No limit rule is known.'
UNION ALL SELECT 'parameter_values_raw_has_rows', CASE WHEN EXISTS (SELECT 1 FROM reading_deliveries) THEN 0 ELSE 1 END, 'Staging has no readings.'
