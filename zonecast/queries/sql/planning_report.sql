-- uses: scale_by_category, unit_slots, list_zones, slot_names
WITH peaks AS (
  SELECT * FROM scale_by_category
  QUALIFY row_number() OVER (PARTITION BY level, category, unit ORDER BY expected DESC, dow, band) = 1
)
SELECT level, category,
  (row_number() OVER (PARTITION BY level, category ORDER BY p.expected DESC, list_order))::INTEGER AS peak_rank,
  unit, zone_label, short_day_label AS day_label, band_label, p.expected, expected_per_km2,
  CASE WHEN category = 'Todos' THEN round(risk_index)::INTEGER END AS risk
FROM peaks p
JOIN unit_slots USING (level, unit, dow, band)
JOIN list_zones USING (level, unit)
JOIN slot_names USING (dow, band)
QUALIFY peak_rank <= 10
