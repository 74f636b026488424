-- uses: peak_slot_per_zone, write_zone_geojson
SELECT (row_number() OVER (ORDER BY expected DESC, zone_name))::INTEGER AS peak_rank,
  zone_name, dow, band, expected, risk_index, expected / nullif(area_km2, 0) AS expected_per_km2
FROM peak_slot_per_zone LEFT JOIN write_zone_geojson USING (zone_name)
QUALIFY peak_rank <= 10
