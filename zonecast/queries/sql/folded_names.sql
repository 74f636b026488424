-- Every spelling in reports and maps, folded. Of the compatibility forms, this covers accents,
-- full-width characters and spaces.
-- uses: typed_reports, boundary_features
SELECT spelling,
  regexp_replace(coalesce(array_to_string([
    CASE WHEN letter = 'Ñ' OR unicode(letter) < 128 THEN letter
         WHEN unicode(letter) BETWEEN 65281 AND 65374 THEN chr(unicode(letter) - 65248)
         WHEN regexp_full_match(letter, '\p{Zs}') THEN ' '
         ELSE regexp_replace(strip_accents(letter), '[^[:ascii:]]', '', 'g') END
    FOR letter IN string_split(upper(regexp_replace(spelling, '^[\s\pZ]+|[\s\pZ]+$', '', 'g')), '')
  ], ''), ''), '\s+', ' ', 'g') AS folded
FROM (SELECT raw_zone AS spelling FROM typed_reports UNION SELECT raw_name FROM boundary_features)
WHERE spelling IS NOT NULL
