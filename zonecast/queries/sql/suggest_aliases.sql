-- uses: reconcile_names, write_zone_geojson
-- The distance here counts bytes, so the only letter of two bytes gets a stand-in.
WITH near AS (
    SELECT names.zone_name, zones.zone_name AS suggestion,
           levenshtein(replace(names.zone_name, 'Ñ', chr(1)), replace(zones.zone_name, 'Ñ', chr(1))) AS distance
    FROM reconcile_names AS names, write_zone_geojson AS zones
    QUALIFY distance <= 3 AND distance = min(distance) OVER (PARTITION BY names.zone_name)
)
SELECT zone_name, incident_rows, min(suggestion) AS suggestion, min(distance)::INT AS distance,
       count(suggestion) AS equally_near
FROM reconcile_names LEFT JOIN near USING (zone_name)
WHERE side = 'only_in_incidents'
GROUP BY ALL
