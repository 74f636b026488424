-- uses: category_shares, unit_profiles
SELECT category, exact::DOUBLE AS volume,
  (row_number() OVER (ORDER BY exact DESC, category))::INTEGER AS category_rank
FROM (
  SELECT category, sum(coalesce(share, 0)::DECIMAL(18, 4) * total_12m) AS exact
  FROM category_shares JOIN unit_profiles USING (level, unit) WHERE level = 'zone' GROUP BY category
)
