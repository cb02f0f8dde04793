WITH levels AS (
    SELECT total_reviews_written AS ratings_written, count(*) AS reviewers, sum(total_reviews_written) AS ratings
    FROM {{reviewer_metrics}}
    WHERE reviewerID IS NOT NULL AND total_reviews_written > 0
    GROUP BY ALL
)
SELECT ratings_written, reviewers,
       sum(reviewers) OVER (ORDER BY ratings_written) / sum(reviewers) OVER () AS reviewer_share,
       sum(ratings) OVER (ORDER BY ratings_written) / sum(ratings) OVER () AS rating_share
FROM levels
