-- uses: typed_reports, csv_records
WITH headers AS (
  SELECT f.file_id, file_name, f.source_year, coalesce(fields, []) AS header,
    ['fecha', 'franja', 'tipo', 'subtipo', 'uso_arma', 'uso_moto',
     'barrio', 'comuna', 'latitud', 'longitud', 'cantidad'] AS known
  FROM incident_csv_files f LEFT JOIN csv_records r ON r.file_id = f.file_id AND record_no = 1
)
SELECT file_id, file_name, h.source_year,
  list_sort([name FOR name IN known IF NOT list_contains(header, name)]) AS missing_columns,
  list_sort(list_distinct([name FOR name IN header IF name <> '' AND NOT list_contains(known, name)]))
    AS extra_columns,
  count(kept) AS total_rows,
  count(*) FILTER (no_date) AS no_date,
  count(*) FILTER (no_zone) AS no_zone,
  count(*) FILTER (bad_hour) AS bad_hour,
  count(*) FILTER (kept) AS kept_rows,
  round_even(10000 * count(*) FILTER (NOT kept) / nullif(count(kept), 0), 0) / 100 AS dropped_pct
FROM headers h LEFT JOIN typed_reports USING (file_id)
GROUP BY file_id, file_name, h.source_year, header, known
