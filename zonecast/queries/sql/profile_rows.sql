-- The incidents of the last twelve months, once under their zone and once under their district.
-- uses: clean_incidents
WITH recent AS (
  SELECT * FROM clean_incidents WHERE event_date >= (SELECT max(event_date) FROM clean_incidents) - 365
)
SELECT 'zone' AS level, zone_name AS unit, * FROM recent
UNION ALL
SELECT 'district', district::VARCHAR, * FROM recent WHERE district IS NOT NULL
