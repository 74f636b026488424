-- uses: replayed_scores
SELECT as_of_week, zone_name, if(z > 0, 'rising', 'falling') AS direction,
  (row_number() OVER (PARTITION BY as_of_week, z > 0 ORDER BY abs(z) DESC, zone_name))::INTEGER AS alert_rank,
  observed, expected, change_pct, z
FROM replayed_scores WHERE abs(z) >= 2
