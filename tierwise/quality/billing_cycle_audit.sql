WITH cycles AS (
    SELECT subscription_id, end_date, start_date + to_months(n::INTEGER) AS opens,
           start_date + to_months(n::INTEGER + 1) AS closes
    FROM (SELECT *, unnest(range(date_diff('month', start_date, DATE '2026-03-31') + 1)) AS n
          FROM subscriptions)
)
SELECT c.subscription_id, c.opens::DATE AS cycle_start, count(i.invoice_id) AS invoice_count,
       coalesce(sum(i.total), 0)::DECIMAL(20, 2) AS billed
FROM cycles c
LEFT JOIN (SELECT DISTINCT * FROM invoices) i
    ON i.subscription_id = c.subscription_id AND i.issued_at >= c.opens AND i.issued_at < c.closes
WHERE c.opens < c.end_date AND c.opens <= DATE '2026-03-31'
GROUP BY 1, 2
HAVING invoice_count <> 1
