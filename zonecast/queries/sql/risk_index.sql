-- uses: densify_slots
WITH ordered AS (
  SELECT zone_name, dow, band, max(week_start) + 7 AS week_start,
    round_even(100 * greatest(sum(n), 0) / count(*), 0) / 100 AS expected,
    row_number() OVER (ORDER BY greatest(sum(n), 0), zone_name, dow, band) - 1 AS slot_order
  FROM densify_slots GROUP BY zone_name, dow, band
), indexed AS (
  SELECT *, round_even(1000 * slot_order / (SELECT count(*) - 1 FROM ordered), 0) / 10 AS risk_index FROM ordered
)
SELECT *, CASE WHEN risk_index >= 74.5 THEN 'high' WHEN risk_index >= 39.5 THEN 'mid' ELSE 'low' END AS risk_tier
FROM indexed
