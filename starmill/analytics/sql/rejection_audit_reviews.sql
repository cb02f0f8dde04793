WITH candidates AS (
    SELECT place, asin, review_id, min(star_rating) AS star_rating, max(helpful_votes) AS helpful_votes
    FROM {{top_rejected_products}} JOIN reviews ON product_id = asin
    WHERE reviews.star_rating <= 2
    GROUP BY ALL
)
SELECT place, asin, (row_number() OVER best)::INTEGER AS review_place, review_id, star_rating, helpful_votes
FROM candidates
WINDOW best AS (PARTITION BY place ORDER BY helpful_votes DESC NULLS LAST, review_id)
QUALIFY review_place <= 3
