-- uses: scale_by_category
SELECT level, category, dow, band, count(*) AS units,
  coalesce(nullif(list_sort(list(coalesce(expected_per_km2, expected)))[95 * count(*) // 100 + 1], 0), 1)
    AS cap_per_km2
FROM scale_by_category GROUP BY level, category, dow, band
