-- uses: risk_index, zone_profile
WITH sums AS (
  SELECT district, dow, band, count(*) AS zone_count, sum(expected::DECIMAL(18, 2)) AS exact
  FROM risk_index LEFT JOIN zone_profile USING (zone_name) GROUP BY ALL
), ordered AS (
  SELECT *, row_number() OVER (ORDER BY exact, district NULLS LAST, dow, band) - 1 AS place FROM sums
)
SELECT district, dow, band, zone_count, exact::DOUBLE AS expected,
  round_even(1000 * place / (SELECT count(*) - 1 FROM sums), 0) / 10 AS risk_index
FROM ordered
