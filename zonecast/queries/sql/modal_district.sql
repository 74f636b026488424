-- uses: district_votes, write_zone_geojson
SELECT v.*, m.district AS map_district, v.district = m.district AS agrees
FROM district_votes v LEFT JOIN write_zone_geojson m USING (zone_name)
