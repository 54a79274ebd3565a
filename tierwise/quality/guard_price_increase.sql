WITH changes AS (
    SELECT DISTINCT request_id, tier_id, price AS old_price, new_price,
           ((new_price - price) * 100)::BIGINT AS cents_more,
           CASE WHEN price > 0 THEN (price * 100)::BIGINT END AS cents_before
    FROM requests JOIN tiers USING (tier_id)
    WHERE kind = 'reprice' AND new_price IS NOT NULL
)
SELECT request_id, tier_id, old_price, new_price,
       (sign(cents_more) * ((abs(cents_more) * 20000 + cents_before) // (2 * cents_before)) * 0.01)
           ::DECIMAL(16, 2) AS change_pct,
       coalesce(change_pct <= 50, true) AS accepted,
       CASE WHEN NOT accepted THEN 'price_rise' END AS reason
FROM changes
