-- uses: clean_incidents, quality_report, reconcile_names
SELECT
  (SELECT min(event_date) FROM clean_incidents) AS date_min,
  (SELECT max(event_date) FROM clean_incidents) AS date_max,
  (SELECT date_trunc('week', max(event_date) - 6)::DATE FROM clean_incidents) AS last_complete_week,
  (SELECT count(DISTINCT zone_name) FROM clean_incidents) AS zones,
  *,
  ARRAY(SELECT zone_name FROM reconcile_names WHERE side = 'only_in_incidents' ORDER BY zone_name)
    AS only_in_incidents,
  ARRAY(SELECT zone_name FROM reconcile_names WHERE side = 'only_in_geometry' ORDER BY zone_name)
    AS only_in_geometry
FROM quality_report
