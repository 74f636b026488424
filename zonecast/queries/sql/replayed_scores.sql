-- Every zone's score as of every past week, and the score of the four weeks after it.
-- uses: observed_weeks, zone_weekly_totals
WITH sums AS (
  SELECT cut.week_start AS as_of_week, cut.age - 1 AS later_weeks, zone_name,
    (sum(n) FILTER (w.age - cut.age BETWEEN 0 AND 3))::BIGINT AS observed,
    sum(n) FILTER (w.age - cut.age >= 4) AS earlier,
    coalesce(sum(n) FILTER (w.age < cut.age), 0) AS later
  FROM zone_weekly_totals JOIN observed_weeks w USING (week_start)
  JOIN observed_weeks cut ON w.age BETWEEN cut.age - 4 AND cut.age + 15
  WHERE cut.age + 15 <= (SELECT max(age) FROM observed_weeks)
  GROUP BY cut.week_start, cut.age, zone_name
)
SELECT as_of_week, later_weeks, zone_name, observed, round_even(10 * earlier / 3, 0) / 10 AS expected,
  round_even(1000 * (3 * observed - earlier) / earlier, 0) / 10 AS change_pct,
  round_even(100 * (3 * observed - earlier) / sqrt(abs(3 * earlier)), 0) / 100 AS z,
  round_even(100 * (3 * later - earlier) / sqrt(abs(3 * earlier)), 0) / 100 AS later_z
FROM sums WHERE observed IS NOT NULL AND earlier >= 60
