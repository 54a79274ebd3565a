SELECT creator_id, count(tier_id) AS tier_count, count(tier_id) BETWEEN 1 AND 3 AS in_range
FROM creators LEFT JOIN tiers USING (creator_id)
GROUP BY creator_id
ORDER BY tier_count DESC, creator_id
