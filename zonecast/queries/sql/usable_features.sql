-- The boundary features that have a unit and a polygon.
-- uses: boundary_features, folded_names
WITH texts AS (
  SELECT layer, file_id, feature_no, properties, shape_json, folded,
    json_extract_string(shape_json, '$.type') AS geometry_type,
    json_extract_string(properties, '$.' || if(layer = 'district', 'area',
      [k FOR k IN json_keys(properties) IF lower(k) = 'area'][1])) AS area_text,
    json_extract_string(properties, if(
      layer = 'district'
        OR coalesce(json_extract(properties, '$.COMUNA')::VARCHAR, 'null') IN ('null', '""', '0', '0.0'),
      '$.comuna', '$.COMUNA')) AS district_text
  FROM boundary_features LEFT JOIN folded_names ON spelling = raw_name
), numbers AS (
  SELECT *, try_cast(regexp_extract(
    COLUMNS('^(area|district)_text$'), '^[ \t]*([+-]?(?:\d+\.?\d*|\.\d+)(?:[eE][+-]?\d+)?)[ \t]*$', 1
  ) AS DOUBLE) AS '\1_number'
  FROM texts
)
SELECT layer, file_id, feature_no, properties, geometry_type,
  area_number AS declared_area,
  try_cast(trunc(district_number) AS INTEGER) AS district,
  if(layer = 'zone', folded, district::VARCHAR) AS unit,
  CASE geometry_type
    WHEN 'Polygon' THEN [try_cast(json_extract(shape_json, '$.coordinates') AS DOUBLE[][][])]
    ELSE try_cast(json_extract(shape_json, '$.coordinates') AS DOUBLE[][][][]) END AS shape
FROM numbers
WHERE geometry_type IN ('Polygon', 'MultiPolygon') AND unit IS NOT NULL
