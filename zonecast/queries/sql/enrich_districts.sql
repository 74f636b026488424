-- uses: unit_records, enrich_zones
SELECT district, zones, r.* EXCLUDE (level, unit)
FROM (SELECT district, list(zone_name ORDER BY zone_name) AS zones FROM enrich_zones GROUP BY district)
JOIN unit_records r ON level = 'district' AND unit = coalesce(district::VARCHAR, 'None')
