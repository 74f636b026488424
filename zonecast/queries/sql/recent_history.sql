-- uses: densify_daily
SELECT * FROM densify_daily
QUALIFY row_number() OVER (PARTITION BY level, unit ORDER BY event_date DESC) <= 60
