-- Every record of every report file as a list of fields; record 1 is the header.
SELECT file_id, source_year, record_no,
  [CASE WHEN piece[1] = '"' THEN replace(piece[2:-2], '""', '"') ELSE piece END
   FOR piece IN regexp_extract_all(record || ',', '((?:"[^"]*"|[^",])*),', 1)] AS fields
FROM (
  SELECT file_id, source_year, unnest(records) AS record, generate_subscripts(records, 1) AS record_no
  FROM (
    SELECT *, regexp_extract_all(ltrim(content, chr(65279)), '(?:"[^"]*"|[^"\r\n])+') AS records
    FROM incident_csv_files
  )
)
