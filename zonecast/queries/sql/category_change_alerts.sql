-- uses: observed_weeks, clean_incidents
SELECT zone_name, category, observed, round_even(10 * earlier / 3, 0) / 10 AS expected,
  round_even(1000 * (3 * observed - earlier) / earlier, 0) / 10 AS change_pct,
  round_even(100 * (3 * observed - earlier) / sqrt(3 * earlier), 0) / 100 AS z,
  CASE WHEN z >= 2 THEN 'rising' WHEN z <= -2 THEN 'falling' ELSE 'steady' END AS direction
FROM (
  SELECT zone_name, category, (sum(qty) FILTER (age <= 4))::BIGINT AS observed,
    sum(qty) FILTER (age BETWEEN 5 AND 16) AS earlier
  FROM clean_incidents JOIN observed_weeks USING (week_start) WHERE category IS NOT NULL GROUP BY ALL
)
WHERE observed IS NOT NULL AND earlier >= 60
