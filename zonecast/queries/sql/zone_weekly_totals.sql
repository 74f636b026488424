-- uses: weekly_slot_counts
SELECT zone_name, week_start, sum(n)::BIGINT AS n FROM weekly_slot_counts GROUP BY ALL
