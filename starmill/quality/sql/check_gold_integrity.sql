WITH products AS {{product_metrics}}, counts(rule, checked_rows, violations) AS (
    SELECT 'product_keys', count(*), count(*) FILTER (total_reviews < 1 OR asin IS NULL) FROM products
    UNION ALL
    SELECT 'rating_bounds', count(*), count(*) FILTER (avg_rating NOT BETWEEN 1 AND 5) FROM products
    UNION ALL
    SELECT 'rate_bounds', count(*), count(*) FILTER (rejection_rate_pct NOT BETWEEN 0 AND 100) FROM products
    UNION ALL
    SELECT 'month_partitions', count(*),
           count(*) FILTER (review_year < 1990 OR review_month NOT BETWEEN 1 AND 12)
    FROM {{monthly_product_metrics}}
)
SELECT *, violations = 0 AS passed FROM counts
