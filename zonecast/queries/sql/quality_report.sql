-- uses: typed_reports
SELECT count(*) AS total_rows,
  count(*) FILTER (no_date) AS no_date,
  count(*) FILTER (no_zone) AS no_zone,
  count(*) FILTER (bad_hour) AS bad_hour,
  count(*) FILTER (kept) AS kept_rows,
  round_even(10000 * count(*) FILTER (NOT kept) / nullif(count(*), 0), 0) / 100 AS dropped_pct
FROM typed_reports WHERE origin = 'original'
