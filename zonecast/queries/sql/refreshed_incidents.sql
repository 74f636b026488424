-- The clean incidents once the reissued source years have replaced the old ones.
-- uses: clean_reports
SELECT * FROM clean_reports
WHERE origin = 'reissue'
  OR origin = 'original' AND source_year NOT IN (SELECT source_year FROM incident_reissues)
