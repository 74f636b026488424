-- uses: clean_incidents
SELECT week_start, zone_name, dow, band, sum(qty)::BIGINT AS n
FROM clean_incidents
WHERE week_start + 6 <= (SELECT max(event_date) FROM clean_incidents)
GROUP BY ALL
