-- uses: clean_incidents
SELECT 'city' AS level, 'ALL' AS unit, event_date, sum(qty)::BIGINT AS n FROM clean_incidents GROUP BY ALL
UNION ALL
SELECT 'district', district::VARCHAR, event_date, sum(qty)::BIGINT
FROM clean_incidents WHERE district IS NOT NULL GROUP BY ALL
UNION ALL
SELECT 'zone', zone_name, event_date, sum(qty)::BIGINT FROM clean_incidents GROUP BY ALL
