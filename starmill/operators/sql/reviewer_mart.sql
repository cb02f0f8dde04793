-- The reviewer mart of a relation named silver.
WITH keyed AS (SELECT customer_id AS key, star_rating, review_date FROM silver)
SELECT key AS reviewerID, total_reviews AS total_reviews_written, total_reviews AS total_reviews_by_reviewer,
       avg_rating AS avg_rating_given, first_review_date AS first_active_date,
       last_review_date AS last_active_date
FROM {{rating_figures}}
