SELECT 'sites' AS table_name,
       (SELECT count(*) FROM sites WHERE location_id NOT IN (SELECT location_id FROM site_updates WHERE location_id IS NOT NULL))
       + (SELECT count(DISTINCT location_id) FROM site_updates) AS row_count
UNION ALL
SELECT 'limit_rules', (SELECT count(*) FROM (SELECT DISTINCT parameter_name, limit_type, averaging_period, valid_from FROM limit_rules))
