SELECT asin, review_year || '-' || lpad(review_month::VARCHAR, 2, '0') AS periodo,
       (row_number() OVER (PARTITION BY asin ORDER BY review_year, review_month))::INTEGER AS point_no,
       monthly_reviews, monthly_avg_rating
FROM {{monthly_product_metrics}}
WHERE asin IN (SELECT asin FROM {{most_reviewed_products}})
