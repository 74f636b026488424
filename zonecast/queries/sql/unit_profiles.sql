-- The profile of every zone and district.
-- uses: profile_rows, category_shares, band_distribution
WITH totals AS (
  SELECT level, unit, sum(qty)::BIGINT AS total_12m,
    round_even(1000 * sum(if(weapon = 'SI', qty, 0)) / nullif(sum(qty), 0), 0) / 10 AS weapon_pct,
    round_even(1000 * sum(if(motorbike = 'SI', qty, 0)) / nullif(sum(qty), 0), 0) / 10 AS motorbike_pct
  FROM profile_rows GROUP BY ALL
), mixes AS (
  SELECT level, unit,
    list({'category': category, 'pct': round_even(1000 * n / nullif(total_12m, 0), 0) / 10}
      ORDER BY category_rank) FILTER (category_rank <= 4) AS top_categories,
    list({'category': category, 'share': share} ORDER BY category) AS category_share
  FROM category_shares JOIN totals USING (level, unit) GROUP BY level, unit
), bands AS (
  SELECT level, unit, list(n ORDER BY band) AS band_counts FROM band_distribution GROUP BY level, unit
)
SELECT level, unit, total_12m, coalesce(top_categories, []) AS top_categories,
  coalesce(category_share, []) AS category_share, weapon_pct, motorbike_pct, band_counts
FROM totals JOIN bands USING (level, unit) LEFT JOIN mixes USING (level, unit)
