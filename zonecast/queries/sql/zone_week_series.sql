-- uses: observed_weeks, zone_weekly_totals
WITH grid AS (
  SELECT zone_name, unnest((SELECT list(week_start) FROM observed_weeks WHERE age <= 16)) AS week_start
  FROM (SELECT DISTINCT zone_name FROM zone_weekly_totals JOIN observed_weeks USING (week_start) WHERE age <= 16)
), listed AS (
  SELECT zone_name, list(coalesce(n, 0) ORDER BY week_start) AS series
  FROM grid LEFT JOIN zone_weekly_totals USING (zone_name, week_start) GROUP BY zone_name
)
SELECT *, [(n - list_min(series)) / greatest(list_max(series) - list_min(series), 1) FOR n IN series] AS shape
FROM listed
