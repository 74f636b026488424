-- uses: clean_incidents, refreshed_incidents
SELECT zone_name, week_start,
  CASE WHEN old_n IS NULL THEN 'added' WHEN new_n IS NULL THEN 'removed' ELSE 'changed' END AS status,
  old_n, new_n, coalesce(new_n, 0) - coalesce(old_n, 0) AS delta
FROM (SELECT zone_name, week_start, sum(qty)::BIGINT AS old_n FROM clean_incidents GROUP BY ALL)
FULL JOIN (SELECT zone_name, week_start, sum(qty)::BIGINT AS new_n FROM refreshed_incidents GROUP BY ALL)
  USING (zone_name, week_start)
WHERE old_n IS DISTINCT FROM new_n
