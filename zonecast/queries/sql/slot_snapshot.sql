-- uses: scale_by_category, unit_slots, current_features
SELECT level, unit, dow IS NOT NULL AS has_forecast, file_id IS NOT NULL AS on_map, expected,
  coalesce(expected_per_km2, expected, 0) AS map_value, round(risk_index)::INTEGER AS risk
FROM (
  SELECT s.*, risk_index FROM scale_by_category s JOIN unit_slots USING (level, unit, dow, band)
  WHERE dow = 4 AND band = 5 AND category = 'Todos'
)
FULL JOIN (SELECT layer AS level, unit, file_id FROM current_features) USING (level, unit)
