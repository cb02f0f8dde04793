-- The most rejected significant products of a relation named silver.
SELECT (row_number() OVER (ORDER BY rejection_rate_pct DESC, asin NULLS LAST))::INTEGER AS place,
       asin, total_reviews, avg_rating, rejection_rate_pct
FROM {{product_mart}}
WHERE total_reviews >= 15
QUALIFY place <= 20
