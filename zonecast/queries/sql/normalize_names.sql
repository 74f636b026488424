-- uses: coerce_types, folded_names
SELECT raw_zone, folded, coalesce(a.zone_name, folded) AS zone_name,
  coalesce(a.zone_name, folded) <> folded AS aliased, count(*) AS reports
FROM coerce_types JOIN folded_names ON spelling = raw_zone LEFT JOIN zone_aliases a ON alias_name = folded
GROUP BY ALL
