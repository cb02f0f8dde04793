SELECT asin, total_reviews, avg_rating, rejection_rate_pct
FROM {{product_metrics}}
WHERE total_reviews >= 15
