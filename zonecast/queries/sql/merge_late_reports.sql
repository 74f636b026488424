-- uses: clean_reports
SELECT week_start, zone_name, dow, band, sum(qty)::BIGINT AS n,
  min(delivery) AS first_delivery, max(delivery) AS last_delivery
FROM (
  SELECT *, CASE WHEN received_at < TIMESTAMP '2025-11-01' THEN 0 WHEN received_at < TIMESTAMP '2025-12-01' THEN 1
                 WHEN received_at < TIMESTAMP '2026-01-01' THEN 2 ELSE 3 END AS delivery
  FROM clean_reports WHERE origin = 'original'
)
GROUP BY ALL
