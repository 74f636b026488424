-- uses: observed_weeks, zone_weekly_totals, zone_week_series
SELECT zone_name, observed, round_even(10 * earlier / 3, 0) / 10 AS expected,
  round_even(1000 * (3 * observed - earlier) / earlier, 0) / 10 AS change_pct,
  round_even(100 * (3 * observed - earlier) / sqrt(3 * earlier), 0) / 100 AS z,
  series
FROM (
  SELECT zone_name, (sum(n) FILTER (age <= 4))::BIGINT AS observed, sum(n) FILTER (age BETWEEN 5 AND 16) AS earlier
  FROM zone_weekly_totals JOIN observed_weeks USING (week_start) GROUP BY zone_name
) JOIN zone_week_series USING (zone_name)
WHERE observed IS NOT NULL AND earlier >= 60
