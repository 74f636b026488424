-- uses: csv_file_audit
SELECT source_year, count(*) AS files,
  sum(COLUMNS('^(total_rows|no_date|no_zone|bad_hour|kept_rows)$'))::BIGINT AS '\1',
  round_even(10000 * sum(total_rows - kept_rows) / nullif(sum(total_rows), 0), 0) / 100 AS dropped_pct
FROM csv_file_audit GROUP BY source_year
