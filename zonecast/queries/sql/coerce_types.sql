-- uses: typed_reports
SELECT report_id, event_date, event_hour, raw_zone, district, category, subcategory, weapon, motorbike,
  lat, lon, qty
FROM typed_reports WHERE origin = 'original'
