-- uses: poisson_change_scores
SELECT if(z > 0, 'rising', 'falling') AS direction,
  (row_number() OVER (PARTITION BY z > 0 ORDER BY abs(z) DESC, zone_name))::INTEGER AS alert_rank, *
FROM poisson_change_scores WHERE abs(z) >= 2
QUALIFY alert_rank <= 6
