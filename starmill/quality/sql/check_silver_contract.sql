WITH rules AS (
    SELECT unnest([
        'review_missing', 'audit_missing', 'product_missing', 'product_format', 'id_format', 'marketplace_code',
        'category', 'rating_range', 'helpful_negative', 'votes_order', 'vine_flag', 'verified_flag', 'date_range'
    ]) AS rule
), breaches AS (
    SELECT unnest(broken) AS name FROM {{reviews_with_broken_rules}}
)
SELECT rule, count(name) AS violations, count(name) = 0 AS passed
FROM rules LEFT JOIN breaches ON name = rule
GROUP BY rule
