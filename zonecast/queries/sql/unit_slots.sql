-- The baseline forecast of zones and districts together.
-- uses: risk_index, district_rollup
SELECT 'zone' AS level, zone_name AS unit, dow, band, expected, r.risk_index FROM risk_index r
UNION ALL
SELECT 'district', coalesce(district::VARCHAR, 'None'), dow, band, expected, risk_index FROM district_rollup
