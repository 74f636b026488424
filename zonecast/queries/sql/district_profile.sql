-- uses: unit_profiles
SELECT try_cast(unit AS INTEGER) AS district, * EXCLUDE (level, unit) FROM unit_profiles WHERE level = 'district'
