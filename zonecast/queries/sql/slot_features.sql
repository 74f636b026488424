-- uses: densify_slots
WITH context AS (
  SELECT zone_name, week_start,
    avg(sum(n)) OVER (PARTITION BY zone_name ORDER BY week_start ROWS BETWEEN 4 PRECEDING AND 1 PRECEDING)
      AS zone_roll_4
  FROM densify_slots GROUP BY zone_name, week_start
)
SELECT week_start, zone_name, dow, band, n,
  (dense_rank() OVER (ORDER BY zone_name) - 1)::INTEGER AS zone_code,
  (row_number() OVER slot - 1)::INTEGER AS trend,
  sin(2 * pi() * month(week_start) / 12) AS month_sin,
  cos(2 * pi() * month(week_start) / 12) AS month_cos,
  (lag(n) OVER slot)::DOUBLE AS lag_1,
  avg(n) OVER (slot ROWS BETWEEN 4 PRECEDING AND 1 PRECEDING) AS roll_4,
  avg(n) OVER (slot ROWS BETWEEN 8 PRECEDING AND 1 PRECEDING) AS roll_8,
  zone_roll_4,
  if(dense_rank() OVER (ORDER BY week_start DESC) <= 26, 'test', 'train') AS split
FROM densify_slots JOIN context USING (zone_name, week_start)
WINDOW slot AS (PARTITION BY zone_name, dow, band ORDER BY week_start)
QUALIFY trend >= 8
