-- Each recent zone's most reported district.
-- uses: profile_rows
SELECT zone_name, district, votes, (sum(votes) OVER (PARTITION BY zone_name))::BIGINT AS total_votes
FROM (SELECT zone_name, district, count(district) AS votes FROM profile_rows WHERE level = 'zone' GROUP BY ALL)
QUALIFY row_number() OVER (PARTITION BY zone_name ORDER BY votes DESC, district) = 1
