-- The usable reports of all three sources, cleaned.
-- uses: typed_reports, folded_names
SELECT origin, received_at, report_id, source_year, event_date, event_hour,
  floor(event_hour / 4)::INTEGER AS band,
  (isodow(event_date) - 1)::INTEGER AS dow,
  date_trunc('week', event_date)::DATE AS week_start,
  category, subcategory, weapon, motorbike, coalesce(a.zone_name, folded) AS zone_name,
  district, lat, lon, qty
FROM typed_reports JOIN folded_names ON spelling = raw_zone LEFT JOIN zone_aliases a ON alias_name = folded
WHERE kept
