-- uses: slot_mean_baseline
SELECT if(grouping(zone_name) = 1, 'city', 'zone') AS level, coalesce(zone_name, 'ALL') AS unit,
  count(*) AS test_rows,
  round_even(round(10000 * avg(abs(n - baseline)), 8), 0) / 10000 AS mae,
  round_even(round(10000 * sqrt(avg((n - baseline) ** 2)), 8), 0) / 10000 AS rmse
FROM slot_mean_baseline GROUP BY ROLLUP (zone_name) HAVING count(*) > 0
