-- uses: current_features
SELECT district,
  if(json_type(properties, '$.barrios') = 'VARCHAR', json_extract_string(properties, '$.barrios'), '')
    AS zone_list,
  area_km2, geometry_type, points
FROM current_features WHERE layer = 'district'
