-- uses: clean_reports
SELECT * EXCLUDE (origin, received_at) FROM clean_reports WHERE origin = 'original'
