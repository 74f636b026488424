-- Every feature of every readable boundary file, with its zone name as written.
WITH documents AS (
  SELECT layer, file_id,
    json_extract(CASE WHEN json_valid(content) THEN content END, '$.features[*]') AS features
  FROM (
    SELECT 'zone' AS layer, * FROM zone_boundary_files
    UNION ALL SELECT 'district', * FROM district_boundary_files
  )
), listed AS (
  SELECT layer, file_id, unnest(features) AS feature, generate_subscripts(features, 1)::INTEGER AS feature_no,
    [k FOR k IN json_keys(features[1], '$.properties') IF lower(k) IN ('barrio', 'nombre', 'name')][1]
      AS name_key
  FROM documents
)
SELECT layer, file_id, feature_no,
  json_extract(feature, '$.properties') AS properties,
  json_extract(feature, '$.geometry') AS shape_json,
  CASE WHEN layer = 'zone' AND json_type(properties, '$.' || name_key) = 'VARCHAR'
    THEN json_extract_string(properties, '$.' || name_key) END AS raw_name
FROM listed
