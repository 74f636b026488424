-- uses: slot_names
SELECT report_id, clock::DATE AS local_date, hour(clock)::INTEGER AS local_hour,
  dow, band, day_label, band_label
FROM (
  SELECT report_id, timezone('America/Argentina/Buenos_Aires', timezone('UTC', received_at)) AS clock
  FROM incident_reports
) JOIN slot_names ON dow = isodow(clock) - 1 AND band = hour(clock) // 4
