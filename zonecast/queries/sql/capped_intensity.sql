-- uses: p95_cap, scale_by_category, current_features
SELECT level, unit, category, dow, band, coalesce(expected_per_km2, expected, 0) AS map_value,
  cap_per_km2 AS cap, sqrt(greatest(least(map_value / cap, 1), 0)) AS intensity
FROM p95_cap
JOIN (SELECT layer AS level, unit FROM current_features) USING (level)
LEFT JOIN scale_by_category USING (level, unit, category, dow, band)
