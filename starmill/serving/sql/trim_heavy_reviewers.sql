SELECT *
FROM (
    SELECT reviewerID, total_reviews_written, avg_rating_given, {{activity_cutoff}} AS cutoff
    FROM {{reviewer_metrics}}
)
WHERE total_reviews_written <= cutoff
