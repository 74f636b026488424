-- uses: unit_records, district_votes
SELECT unit AS zone_name, district, r.* EXCLUDE (level, unit)
FROM unit_records r LEFT JOIN district_votes v ON v.zone_name = unit WHERE level = 'zone'
