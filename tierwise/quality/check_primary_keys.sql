SELECT *
FROM (
    SELECT 'lookups' AS table_name, lookup_id::VARCHAR AS row_key, count(*) AS row_count,
           count(DISTINCT t) AS variant_count
    FROM lookups t GROUP BY 2
    UNION ALL SELECT 'users', user_id::VARCHAR, count(*), count(DISTINCT t) FROM users t GROUP BY 2
    UNION ALL SELECT 'creators', creator_id::VARCHAR, count(*), count(DISTINCT t) FROM creators t GROUP BY 2
    UNION ALL SELECT 'payment_methods', concat(payment_method_id, ':', user_id), count(*), count(DISTINCT t)
              FROM payment_methods t GROUP BY 2
    UNION ALL SELECT 'tiers', tier_id::VARCHAR, count(*), count(DISTINCT t) FROM tiers t GROUP BY 2
    UNION ALL SELECT 'subscriptions', subscription_id::VARCHAR, count(*), count(DISTINCT t)
              FROM subscriptions t GROUP BY 2
    UNION ALL SELECT 'invoices', invoice_id::VARCHAR, count(*), count(DISTINCT t) FROM invoices t GROUP BY 2
    UNION ALL SELECT 'posts', post_id::VARCHAR, count(*), count(DISTINCT t) FROM posts t GROUP BY 2
    UNION ALL SELECT 'post_tags', concat(post_id, ':', tag_id), count(*), count(DISTINCT t)
              FROM post_tags t GROUP BY 2
    UNION ALL SELECT 'post_comments', comment_id::VARCHAR, count(*), count(DISTINCT t)
              FROM post_comments t GROUP BY 2
    UNION ALL SELECT 'reactions', concat(user_id, ':', post_id), count(*), count(DISTINCT t)
              FROM reactions t GROUP BY 2
)
WHERE row_count > 1
