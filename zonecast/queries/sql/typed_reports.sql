-- The reports of all three sources, typed and marked with their faults.
-- uses: missing_markers, read_incident_csv
WITH raw AS (
  SELECT 'original' AS origin, * FROM incident_reports
  UNION ALL BY NAME SELECT 'reissue' AS origin, * FROM incident_reissues
  UNION ALL BY NAME SELECT 'file' AS origin, * FROM read_incident_csv
), parsed AS (
  SELECT origin, report_id, file_id, source_year, received_at,
    CASE WHEN regexp_full_match(fecha, '\d{4}-\d{1,2}-\d{1,2}') AND fecha NOT LIKE '0000%'
      THEN try_cast(fecha AS DATE) END AS event_date,
    CASE WHEN NOT list_contains(markers, COLUMNS('^(barrio|tipo|subtipo|uso_arma|uso_moto)$'))
      THEN COLUMNS('^(barrio|tipo|subtipo|uso_arma|uso_moto)$') END AS '\1',
    nullif(nullif(try_cast(regexp_extract(
      COLUMNS('^(franja|comuna|latitud|longitud|cantidad)$'),
      '^[ \t]*([+-]?(?:\d+\.?\d*|\.\d+)(?:[eE][+-]?\d+)?)[ \t]*$', 1
    ) AS DOUBLE), 'inf'::DOUBLE), '-inf'::DOUBLE) AS '\1'
  FROM (SELECT *, (SELECT list(marker) FROM missing_markers) AS markers FROM raw)
)
SELECT origin, report_id, file_id, source_year, received_at, event_date,
  franja AS event_hour, barrio AS raw_zone, try_cast(trunc(comuna) AS INTEGER) AS district,
  tipo AS category, subtipo AS subcategory, uso_arma AS weapon, uso_moto AS motorbike,
  nullif(latitud, 0) AS lat, nullif(longitud, 0) AS lon,
  coalesce(try_cast(trunc(cantidad) AS INTEGER), 1)::BIGINT AS qty,
  event_date IS NULL AS no_date,
  barrio IS NULL AS no_zone,
  franja IS NULL OR franja < 0 OR franja > 23 AS bad_hour,
  NOT (no_date OR no_zone OR bad_hour) AS kept
FROM parsed
