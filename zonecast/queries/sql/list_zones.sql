-- uses: unit_slots, current_features
SELECT level, u.unit, if(level = 'zone', u.unit, 'Comuna ' || u.unit) AS zone_label,
  (row_number() OVER (
    PARTITION BY level ORDER BY if(level = 'district', try_cast(u.unit AS INTEGER), 0) NULLS LAST, u.unit
  ))::INTEGER AS list_order,
  area_km2
FROM (SELECT DISTINCT level, unit FROM unit_slots) u
LEFT JOIN current_features f ON layer = level AND f.unit = u.unit
