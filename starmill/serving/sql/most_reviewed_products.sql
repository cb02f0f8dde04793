SELECT (row_number() OVER (ORDER BY total_reviews DESC, asin NULLS LAST))::INTEGER AS place, asin, total_reviews
FROM {{product_metrics}}
QUALIFY place <= 30
