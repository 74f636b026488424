-- uses: refreshed_incidents
SELECT source_year, event_date, origin, count(*) AS incident_rows, sum(qty)::BIGINT AS n
FROM refreshed_incidents GROUP BY ALL
