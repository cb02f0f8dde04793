WITH measured AS (SELECT total_reviews_written AS x, 30 AS bins FROM {{trim_heavy_reviewers}})
SELECT * FROM {{equal_bins}}
