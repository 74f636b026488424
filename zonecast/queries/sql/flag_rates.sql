-- uses: profile_rows
SELECT zone_name, category, sum(qty)::BIGINT AS n,
  sum(if(weapon = 'SI', qty, 0))::BIGINT AS weapon_n,
  sum(if(motorbike = 'SI', qty, 0))::BIGINT AS motorbike_n,
  round_even(1000 * weapon_n / nullif(n, 0), 0) / 10 AS weapon_pct,
  round_even(1000 * motorbike_n / nullif(n, 0), 0) / 10 AS motorbike_pct
FROM profile_rows WHERE level = 'zone' AND category IS NOT NULL GROUP BY zone_name, category
