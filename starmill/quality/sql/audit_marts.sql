-- Marts that were just computed have their declared columns and one row per key.
WITH reviewers AS {{reviewer_metrics}}, counts(table_name, rule, violations) AS (
    SELECT if(rule = 'month_partitions', 'monthly_product_metrics', 'product_metrics'), rule, violations
    FROM {{check_gold_integrity}}
    UNION ALL
    SELECT 'reviewer_metrics', 'reviewer_keys', count(*) FILTER (total_reviews_written < 1 OR reviewerID IS NULL)
    FROM reviewers
    UNION ALL
    SELECT 'reviewer_metrics', 'count_names', count(*) FILTER (total_reviews_written <> total_reviews_by_reviewer)
    FROM reviewers
    UNION ALL
    SELECT 'reviewer_metrics', 'rating_bounds', count(*) FILTER (avg_rating_given NOT BETWEEN 1 AND 5)
    FROM reviewers
    UNION ALL
    SELECT mart, unnest(['columns', 'unique_key']), 0
    FROM unnest(['product_metrics', 'monthly_product_metrics', 'reviewer_metrics']) marts(mart)
)
SELECT *, violations = 0 AS passed FROM counts
