-- uses: clean_reports
SELECT * EXCLUDE (origin, received_at, report_id, source_year) FROM clean_reports WHERE origin = 'original'
