-- uses: weekly_slot_counts
WITH zone_weeks AS (
  SELECT zone_name, unnest((
    SELECT generate_series(min(week_start), max(week_start), INTERVAL 7 DAY) FROM weekly_slot_counts
  ))::DATE AS week_start
  FROM (SELECT DISTINCT zone_name FROM weekly_slot_counts)
), grid AS (
  SELECT *, unnest(range(6))::INTEGER AS band FROM (SELECT *, unnest(range(7))::INTEGER AS dow FROM zone_weeks)
)
SELECT week_start, zone_name, dow, band, coalesce(n, 0) AS n
FROM grid LEFT JOIN weekly_slot_counts USING (week_start, zone_name, dow, band)
