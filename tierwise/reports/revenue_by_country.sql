WITH issued AS (SELECT DISTINCT * FROM invoices),
countries AS (
    SELECT min(country) AS country, sum(total)::DECIMAL(20, 2) AS billed,
           (sum(total) * 100)::HUGEINT AS cents,
           (SELECT nullif((sum(total) * 100)::HUGEINT, 0) FROM issued) AS all_cents
    FROM issued JOIN subscriptions USING (subscription_id) JOIN users USING (user_id)
    GROUP BY lower(rtrim(country, ' '))
),
shares AS (
    SELECT *, (abs(cents) * 2000 + abs(all_cents)) // (2 * abs(all_cents)) AS tenths FROM countries
)
SELECT country, billed,
       CASE WHEN tenths > 0 AND sign(cents) <> sign(all_cents) THEN '-' ELSE '' END
           || (tenths // 10)::VARCHAR || '.' || (tenths % 10)::VARCHAR || '%' AS share
FROM shares
ORDER BY billed DESC, country NULLS FIRST
