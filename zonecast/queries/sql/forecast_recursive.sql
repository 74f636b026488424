-- uses: densify_daily, conformal_offset
WITH RECURSIVE steps(level, unit, horizon, event_date, newest_first) AS (
  SELECT level, unit, 0, max(event_date), list(n::DOUBLE ORDER BY event_date DESC)[1:28]
  FROM densify_daily GROUP BY level, unit
  UNION ALL
  SELECT level, unit, horizon + 1, event_date + 1,
    [greatest((newest_first[1] + coalesce(newest_first[7], newest_first[1])) / 2, 0)] || newest_first
  FROM steps WHERE horizon < 14
)
SELECT level, unit, horizon, event_date, newest_first[1] AS pred,
  CASE WHEN o.conformal_offset IS NOT NULL THEN greatest(r - sqrt(r) - o.conformal_offset, 0) END AS p10,
  r + sqrt(r) + o.conformal_offset AS p90
FROM (SELECT *, greatest(list_avg(newest_first[2:29]), 0) AS r FROM steps WHERE horizon > 0)
LEFT JOIN conformal_offset o USING (level, unit)
