-- The published record of every forecast zone and district.
-- uses: unit_slots, list_zones, unit_profiles
WITH by_day AS (
  SELECT level, unit, dow, list(expected ORDER BY band) AS expected, list(risk_index ORDER BY band) AS risk
  FROM unit_slots GROUP BY level, unit, dow
), by_week AS (
  SELECT level, unit, list(expected ORDER BY dow) AS expected, list(risk ORDER BY dow) AS risk
  FROM by_day GROUP BY level, unit
)
SELECT level, unit, area_km2, coalesce(total_12m, 0) AS total_12m,
  coalesce(top_categories, []) AS top_categories, coalesce(category_share, []) AS category_share,
  weapon_pct, motorbike_pct, coalesce(band_counts, [0, 0, 0, 0, 0, 0]) AS band_counts, expected, risk
FROM by_week JOIN list_zones USING (level, unit) LEFT JOIN unit_profiles USING (level, unit)
