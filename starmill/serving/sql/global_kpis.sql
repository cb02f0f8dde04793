SELECT count(asin) AS products,
       coalesce(sum(total_reviews), 0)::BIGINT AS reviews,
       coalesce(sum(round(avg_rating * 100)) / (100 * count(avg_rating)), 0) AS rating,
       (SELECT count(asin) FROM {{monthly_product_metrics}}) AS monthly,
       (SELECT count(DISTINCT customer_id) FROM reviews) AS reviewers
FROM {{product_metrics}}
