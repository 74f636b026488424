-- uses: usable_features
WITH planar AS (
  SELECT *, [
    [{'x': p[1] * (111.32 * cos(radians(-34.61))), 'y': p[2] * 110.57} FOR p IN part[1]] FOR part IN shape
  ] AS outlines
  FROM usable_features
)
SELECT layer, file_id, feature_no, unit,
  coalesce(list_sum([
    abs(list_sum([ring[i].x * ring[i + 1].y - ring[i + 1].x * ring[i].y FOR i IN range(1, len(ring))])) / 2
    FOR ring IN outlines
  ]), 0) AS computed_km2,
  len([ring FOR ring IN outlines IF ring[1] IS DISTINCT FROM ring[-1]]) = 0 AS rings_closed,
  if(declared_area > 1000, 'declared', 'computed') AS area_source,
  round_even(if(declared_area > 1000, declared_area / 10000, computed_km2 * 100), 0) / 100 AS area_km2
FROM planar
