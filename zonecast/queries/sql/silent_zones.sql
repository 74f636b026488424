-- uses: observed_weeks, zone_weekly_totals
SELECT zone_name, max(week_start) AS last_week, round_even(10 * sum(n) / 3, 0) / 10 AS expected,
  round_even(-100 * sqrt(sum(n) / 3), 0) / 100 AS z
FROM zone_weekly_totals JOIN observed_weeks USING (week_start)
WHERE age <= 16 GROUP BY zone_name HAVING min(age) > 4 AND sum(n) >= 60
