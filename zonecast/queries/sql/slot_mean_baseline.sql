-- uses: slot_features
SELECT week_start, zone_name, dow, band, n,
  coalesce(
    avg(n) FILTER (split = 'train') OVER (PARTITION BY zone_name, dow, band),
    avg(n) FILTER (split = 'train') OVER ()
  ) AS baseline
FROM slot_features QUALIFY split = 'test'
