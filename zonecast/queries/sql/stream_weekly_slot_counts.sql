-- uses: clean_incidents
SELECT week_start, zone_name, dow, band, sum(qty)::BIGINT AS n,
  week_start + 6 <= (SELECT max(event_date) FROM clean_incidents) AS complete
FROM clean_incidents GROUP BY week_start, zone_name, dow, band
