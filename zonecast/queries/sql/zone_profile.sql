-- uses: unit_profiles, district_votes
SELECT zone_name, district, p.* EXCLUDE (level, unit)
FROM unit_profiles p JOIN district_votes ON level = 'zone' AND unit = zone_name
