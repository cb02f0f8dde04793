WITH versions AS (
    SELECT review_id, star_rating, ingestion_timestamp AS delivered FROM reviews
    UNION ALL
    SELECT review_id, star_rating, landed_at FROM {{typed_loads}}
), revised AS (
    SELECT first(star_rating ORDER BY delivered, star_rating) AS first_rating,
           last(star_rating ORDER BY delivered, star_rating) AS last_rating
    FROM versions
    WHERE star_rating BETWEEN 1 AND 5
    GROUP BY review_id
    HAVING count(DISTINCT delivered) > 1
)
SELECT first_rating, last_rating, count(*) AS reviews,
       count(*) / sum(count(*)) OVER (PARTITION BY first_rating) AS share
FROM revised
GROUP BY first_rating, last_rating
