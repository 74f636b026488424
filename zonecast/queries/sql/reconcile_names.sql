-- uses: clean_incidents, write_zone_geojson
SELECT zone_name, 'only_in_incidents' AS side, count(*) AS incident_rows
FROM clean_incidents ANTI JOIN write_zone_geojson USING (zone_name) GROUP BY zone_name
UNION ALL
SELECT zone_name, 'only_in_geometry', 0 FROM write_zone_geojson ANTI JOIN clean_incidents USING (zone_name)
