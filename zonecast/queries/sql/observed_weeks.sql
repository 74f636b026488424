-- The complete weeks that have incidents; the latest has age 1.
-- uses: weekly_slot_counts
SELECT week_start, row_number() OVER (ORDER BY week_start DESC) AS age
FROM (SELECT DISTINCT week_start FROM weekly_slot_counts)
