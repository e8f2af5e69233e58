WITH winners AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (PARTITION BY location_id
                                     ORDER BY batch_at DESC, location_name DESC, timezone DESC) AS rn
        FROM site_updates)
    WHERE rn = 1
)
SELECT location_id, location_name, latitude, longitude, country_code, timezone
FROM sites WHERE location_id NOT IN (SELECT location_id FROM site_updates WHERE location_id IS NOT NULL)
UNION ALL
SELECT location_id, location_name, latitude, longitude, country_code, timezone FROM winners
