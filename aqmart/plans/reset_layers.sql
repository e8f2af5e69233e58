SELECT * FROM (VALUES ('raw_readings', 0), ('landing_log', 0), ('run_ledger', 0),
       ('fact_measurement', 0), ('daily_stats', 0), ('test_results', 0)) AS t(table_name, row_count)
UNION ALL SELECT 'sites', count(*) FROM sites
UNION ALL SELECT 'sensors', count(*) FROM sensors
UNION ALL SELECT 'pollutants', count(*) FROM pollutants
UNION ALL SELECT 'limit_rules', count(*) FROM limit_rules
