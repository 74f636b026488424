-- The last published feature of every zone and district.
-- uses: usable_features, read_geojson, polygon_area
SELECT f.*, points, area_km2
FROM usable_features f
JOIN read_geojson USING (layer, file_id, feature_no)
JOIN polygon_area USING (layer, file_id, feature_no)
QUALIFY row_number() OVER (PARTITION BY layer, f.unit ORDER BY file_id DESC, feature_no DESC) = 1
