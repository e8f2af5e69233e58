SELECT 'sensors.location_id' AS relation, location_id AS value, count(*) AS row_count FROM sensors
  WHERE location_id IS NOT NULL AND location_id NOT IN (SELECT location_id FROM sites WHERE location_id IS NOT NULL) GROUP BY 2
UNION ALL SELECT 'sensors.parameter_name', parameter_name, count(*) FROM sensors
  WHERE parameter_name IS NOT NULL AND parameter_name NOT IN (SELECT parameter_name FROM pollutants) GROUP BY 2
UNION ALL SELECT 'limit_rules.parameter_name', parameter_name, count(*) FROM limit_rules
  WHERE parameter_name IS NOT NULL AND parameter_name NOT IN (SELECT parameter_name FROM pollutants) GROUP BY 2
UNION ALL SELECT 'reading_deliveries.sensor_id', sensor_id, count(*) FROM reading_deliveries
  WHERE sensor_id IS NOT NULL AND sensor_id NOT IN (SELECT sensor_id FROM sensors WHERE sensor_id IS NOT NULL) GROUP BY 2
UNION ALL SELECT 'reading_deliveries.run_id', run_id, count(*) FROM reading_deliveries
  WHERE run_id IS NOT NULL AND run_id NOT IN (SELECT run_id FROM fetch_runs WHERE run_id IS NOT NULL) GROUP BY 2
UNION ALL SELECT 'api_responses.run_id', run_id, count(*) FROM api_responses
  WHERE run_id IS NOT NULL AND run_id NOT IN (SELECT run_id FROM fetch_runs WHERE run_id IS NOT NULL) GROUP BY 2
