SELECT 'sites' AS table_name, location_id AS key_value, count(*) AS occurrences FROM sites GROUP BY 2 HAVING count(*) > 1
UNION ALL SELECT 'pollutants', parameter_name, count(*) FROM pollutants GROUP BY 2 HAVING count(*) > 1
UNION ALL SELECT 'sensors', sensor_id, count(*) FROM sensors GROUP BY 2 HAVING count(*) > 1
UNION ALL SELECT 'limit_rules', concat_ws('|', parameter_name, limit_type, averaging_period, strftime(valid_from, '%Y-%m-%d')), count(*)
          FROM limit_rules GROUP BY 2 HAVING count(*) > 1
UNION ALL SELECT 'reading_deliveries', CAST(delivery_id AS VARCHAR), count(*) FROM reading_deliveries GROUP BY 2 HAVING count(*) > 1
UNION ALL SELECT 'api_responses', CAST(response_id AS VARCHAR), count(*) FROM api_responses GROUP BY 2 HAVING count(*) > 1
UNION ALL SELECT 'site_updates', concat_ws('|', location_id, strftime(batch_at AT TIME ZONE 'UTC', '%Y-%m-%dT%H:%M:%S.%fZ')), count(*)
          FROM site_updates GROUP BY 2 HAVING count(*) > 1
