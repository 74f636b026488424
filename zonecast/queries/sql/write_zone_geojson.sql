-- uses: current_features
SELECT unit AS zone_name, district, area_km2, geometry_type, points FROM current_features WHERE layer = 'zone'
