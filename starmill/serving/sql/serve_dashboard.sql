WITH kpis AS {{global_kpis}}, popular AS {{most_reviewed_products}}
SELECT 'kpi' AS panel, unnest([1, 2, 3, 4, 5]) AS place,
       unnest(['products', 'reviews', 'monthly', 'reviewers', 'rating']) AS label,
       unnest([products, reviews, monthly, reviewers, NULL]) AS amount,
       unnest([NULL, NULL, NULL, NULL, rating]) AS score
FROM kpis
UNION ALL
SELECT 'rejected', place, asin, total_reviews, rejection_rate_pct FROM {{top_rejected_products}}
UNION ALL
SELECT 'popular', place, asin, total_reviews, NULL FROM popular
UNION ALL
SELECT 'trend', point_no, periodo, monthly_reviews, monthly_avg_rating
FROM {{monthly_trends}}
WHERE asin = (SELECT asin FROM popular WHERE place = 1)
