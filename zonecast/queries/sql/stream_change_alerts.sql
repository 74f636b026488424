-- uses: poisson_change_scores, observed_weeks
SELECT zone_name, (SELECT max(week_start) FROM observed_weeks) AS as_of_week, observed, expected, change_pct, z,
  CASE WHEN z >= 2 THEN 'rising' WHEN z <= -2 THEN 'falling' ELSE 'steady' END AS direction
FROM poisson_change_scores
