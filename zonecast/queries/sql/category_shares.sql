-- uses: profile_rows
SELECT level, unit, category, n::BIGINT AS n,
  round_even(10000 * n / nullif(total, 0), 0) / 10000 AS share,
  (row_number() OVER (PARTITION BY level, unit ORDER BY n DESC, category))::INTEGER AS category_rank
FROM (SELECT level, unit, category, sum(qty) AS n FROM profile_rows WHERE category IS NOT NULL GROUP BY ALL)
JOIN (SELECT level, unit, sum(qty) AS total FROM profile_rows GROUP BY ALL) USING (level, unit)
