-- uses: replayed_scores
SELECT direction, count(z) AS cases,
  count(*) FILTER (way * z >= 2) AS alerts,
  count(*) FILTER (way * later_z >= 2) AS changes,
  count(*) FILTER (way * z >= 2 AND way * later_z >= 2) AS hits,
  hits / nullif(alerts, 0) AS alert_precision,
  hits / nullif(changes, 0) AS alert_recall
FROM (VALUES ('rising', 1), ('falling', -1)) AS directions(direction, way)
LEFT JOIN replayed_scores ON later_weeks >= 4
GROUP BY direction
