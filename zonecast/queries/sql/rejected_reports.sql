-- uses: missing_markers
WITH faults AS (
  SELECT *,
    try_cast(regexp_extract(fecha, '^\d{4}-\d{1,2}-\d{1,2}$') AS DATE) IS NULL OR fecha LIKE '0000%' AS no_date,
    coalesce(barrio, '') IN (SELECT marker FROM missing_markers) AS no_zone,
    coalesce(try_cast(regexp_extract(franja, '^[ \t]*([-+.\deE]+)[ \t]*$', 1) AS DOUBLE), -1)
      NOT BETWEEN 0 AND 23 AS bad_hour
  FROM incident_reports
)
SELECT * EXCLUDE (no_date, no_zone, bad_hour),
  list_where(['no_date', 'no_zone', 'bad_hour'], [no_date, no_zone, bad_hour]) AS reasons
FROM faults WHERE no_date OR no_zone OR bad_hour
