SELECT count(star_rating) AS total_reviews, coalesce(sum(star_rating), 0)::BIGINT AS sum_rating,
       sum(star_rating) / count(star_rating) AS weighted_rating
FROM reviews
