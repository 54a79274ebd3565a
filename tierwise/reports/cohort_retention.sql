WITH paid AS (
    SELECT user_id, date_trunc('month', issued_at)::DATE AS month, total
    FROM (SELECT DISTINCT * FROM invoices) JOIN subscriptions USING (subscription_id)
),
members AS (SELECT user_id, min(month) AS cohort_month FROM paid GROUP BY 1),
sizes AS (SELECT cohort_month, count(*) AS cohort_size FROM members GROUP BY 1)
SELECT cohort_month, date_diff('month', cohort_month, month)::INTEGER AS months_since, cohort_size,
       count(DISTINCT user_id) AS payers, sum(total)::DECIMAL(20, 2) AS billed,
       count(DISTINCT user_id) / cohort_size AS retention
FROM paid JOIN members USING (user_id) JOIN sizes USING (cohort_month)
GROUP BY 1, 2, 3
