-- uses: stream_daily_totals
WITH grid AS (
  SELECT level, unit, unnest((
    SELECT generate_series(min(event_date), max(event_date), INTERVAL 1 DAY) FROM stream_daily_totals
  ))::DATE AS event_date
  FROM (SELECT DISTINCT level, unit FROM stream_daily_totals)
)
SELECT level, unit, event_date, coalesce(n, 0) AS n
FROM grid LEFT JOIN stream_daily_totals USING (level, unit, event_date)
