-- uses: profile_rows
WITH counted AS (
  SELECT level, unit, band, coalesce(sum(qty), 0)::BIGINT AS n
  FROM (SELECT *, unnest(range(6))::INTEGER AS band FROM (SELECT DISTINCT level, unit FROM profile_rows))
  LEFT JOIN profile_rows USING (level, unit, band)
  GROUP BY ALL
)
SELECT *, floor(100 * n / greatest(max(n) OVER (PARTITION BY level, unit), 1) + 0.5)::BIGINT AS pct_of_peak
FROM counted
