-- uses: densify_slots
SELECT zone_name, dow, band, max(observed_week) + 7 AS week_start,
  (dense_rank() OVER (ORDER BY zone_name) - 1)::INTEGER AS zone_code,
  count(*)::INTEGER AS trend,
  sin(2 * pi() * month(max(observed_week) + 7) / 12) AS month_sin,
  cos(2 * pi() * month(max(observed_week) + 7) / 12) AS month_cos,
  (sum(n) FILTER (age = 1))::DOUBLE AS lag_1,
  CASE WHEN count(*) >= 4 THEN avg(n) FILTER (age <= 4) END AS roll_4,
  CASE WHEN count(*) >= 8 THEN avg(n) FILTER (age <= 8) END AS roll_8,
  CASE WHEN count(*) >= 4 THEN sum(sum(n) FILTER (age <= 4)) OVER (PARTITION BY zone_name) / 4 END
    AS zone_roll_4
FROM (
  SELECT zone_name, dow, band, n, week_start AS observed_week, dense_rank() OVER (ORDER BY week_start DESC) AS age
  FROM densify_slots
)
GROUP BY zone_name, dow, band
