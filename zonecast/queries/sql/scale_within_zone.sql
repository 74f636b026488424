-- uses: unit_slots
SELECT level, unit, dow, band, expected,
  sqrt(expected / greatest(max(expected) OVER (PARTITION BY level, unit), 0.001)) AS heat
FROM unit_slots
