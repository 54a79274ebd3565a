WITH latest AS (
    SELECT tier_id, request_id, new_price FROM requests WHERE kind = 'reprice'
    QUALIFY row_number() OVER (PARTITION BY tier_id ORDER BY request_id DESC) = 1
),
checked AS (
    SELECT *, request_id IS NOT NULL
              AND (new_price >= 0 AND (price <= 0 OR new_price < price * 1.50005)) IS NOT TRUE AS fails
    FROM tiers LEFT JOIN latest USING (tier_id)
),
settled AS (
    SELECT *, CASE WHEN request_id IS NULL THEN 'untouched' WHEN fails THEN 'rejected'
                   WHEN bool_or(fails) OVER (PARTITION BY creator_id) THEN 'cancelled'
                   ELSE 'applied' END AS outcome
    FROM checked
)
SELECT tier_id, creator_id, price AS old_price, if(outcome = 'applied', new_price, price) AS price, outcome
FROM settled
