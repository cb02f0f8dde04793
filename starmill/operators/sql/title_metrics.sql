WITH titles AS (
    SELECT product_id, min(product_title) AS product_title, sum(helpful_votes) AS total, count(helpful_votes) AS n
    FROM reviews
    GROUP BY product_id
)
SELECT product_id, product_title, total_reviews, avg_rating,
       (sign(total) * ((200 * abs(total) + n) // (2 * n)))::DOUBLE / 100 AS avg_helpful_votes
FROM titles JOIN {{product_metrics}} ON asin IS NOT DISTINCT FROM product_id
