SELECT CAST(row_number() OVER (ORDER BY location_name, location_id) AS INTEGER) AS rank_no,
       location_id, location_name, latitude, longitude, country_code, timezone
FROM sites
