-- uses: usable_features
SELECT layer, file_id, feature_no, unit, declared_area, geometry_type,
  len(shape)::INTEGER AS polygons,
  len(flatten(shape))::INTEGER AS rings,
  len(flatten(flatten(shape)))::INTEGER AS points
FROM usable_features
