-- uses: unit_slots, list_zones, category_volume, category_shares
WITH repeated AS (
  SELECT * EXCLUDE (expected), expected::DECIMAL(18, 2) AS unscaled,
    unnest((SELECT list(category) FROM (SELECT category FROM category_volume UNION SELECT 'Todos'))) AS category
  FROM unit_slots JOIN list_zones USING (level, unit)
)
SELECT level, unit, category, dow, band,
  (unscaled * if(category = 'Todos', 1, coalesce(share, 0))::DECIMAL(19, 4))::DOUBLE AS expected,
  expected / nullif(area_km2, 0) AS expected_per_km2
FROM repeated LEFT JOIN category_shares USING (level, unit, category)
