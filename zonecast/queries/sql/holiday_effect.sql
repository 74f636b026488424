-- uses: densify_daily
WITH typed_days AS (
  SELECT *, CASE WHEN event_date IN (SELECT holiday FROM holidays) THEN 'holiday'
                 WHEN event_date + 1 IN (SELECT holiday FROM holidays) THEN 'eve'
                 ELSE 'ordinary' END AS day_type
  FROM densify_daily
), levelled AS (
  SELECT *, avg(n) FILTER (day_type = 'ordinary') OVER (PARTITION BY level, unit, isodow(event_date)) AS usual
  FROM typed_days
)
SELECT level, unit, day_type, count(*) AS n_days, avg(n) AS mean_n, avg(usual) AS usual_n,
  avg(n) / nullif(round(avg(usual), 15), 0) AS ratio
FROM levelled GROUP BY ALL
