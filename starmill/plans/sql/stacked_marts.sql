-- The three marts of a relation named silver, under common column names.
SELECT 'product_metrics' AS mart, asin AS entity_id, NULL::INTEGER AS review_year, NULL::INTEGER AS review_month,
       total_reviews AS ratings, avg_rating, sum_rating, rejection_rate_pct,
       first_review_date AS first_date, last_review_date AS last_date
FROM {{product_mart}}
UNION ALL
SELECT 'monthly_product_metrics', asin, review_year, review_month, monthly_reviews, monthly_avg_rating,
       NULL, NULL, NULL, NULL
FROM {{monthly_mart}}
UNION ALL
SELECT 'reviewer_metrics', reviewerID, NULL, NULL, total_reviews_written, avg_rating_given,
       NULL, NULL, first_active_date, last_active_date
FROM {{reviewer_mart}}
