-- uses: risk_index
SELECT zone_name, dow, band, week_start, expected, r.risk_index FROM risk_index r
QUALIFY row_number() OVER (PARTITION BY zone_name ORDER BY expected DESC, dow, band) = 1
