-- The text of every exported row, rounded in whole numbers.
-- uses: scale_by_category, unit_slots, list_zones, slot_names
WITH whole AS (
  SELECT *, round(s.expected * 1000000)::HUGEINT AS millionths, nullif(round(area_km2 * 100), 0)::HUGEINT AS hectares
  FROM scale_by_category s
  JOIN (SELECT * EXCLUDE (expected) FROM unit_slots) USING (level, unit, dow, band)
  JOIN list_zones USING (level, unit)
  JOIN slot_names USING (dow, band)
)
SELECT level, category, zone_label, day_label, band_label,
  printf('%.2f', sign(millionths) * ((abs(millionths) + 5000) // 10000) / 100) AS expected,
  printf('%.3f', sign(millionths) * ((abs(millionths) + 5 * hectares) // (10 * hectares)) / 1000)
    AS expected_per_km2,
  round(risk_index)::INTEGER AS risk_index
FROM whole
