-- uses: densify_daily
SELECT level, unit, event_date, n,
  (isodow(event_date) - 1)::INTEGER AS dow,
  sin(2 * pi() * month(event_date) / 12) AS month_sin,
  cos(2 * pi() * month(event_date) / 12) AS month_cos,
  (row_number() OVER series - 1)::INTEGER AS trend,
  (event_date IN (SELECT holiday FROM holidays))::INTEGER AS is_holiday,
  (event_date + 1 IN (SELECT holiday FROM holidays))::INTEGER AS is_holiday_eve,
  (lag(n, 1) OVER series)::DOUBLE AS lag_1,
  (lag(n, 7) OVER series)::DOUBLE AS lag_7,
  (lag(n, 14) OVER series)::DOUBLE AS lag_14,
  avg(n) OVER (series ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING) AS roll_7,
  avg(n) OVER (series ROWS BETWEEN 28 PRECEDING AND 1 PRECEDING) AS roll_28,
  CASE WHEN lead(n, 90) OVER series IS NULL THEN 'test'
       WHEN lead(n, 180) OVER series IS NULL THEN 'calibration' ELSE 'train' END AS split
FROM densify_daily
WINDOW series AS (PARTITION BY level, unit ORDER BY event_date)
QUALIFY trend >= 28
