WITH measured AS (
    SELECT round(avg_rating_given * 100)::BIGINT AS x, 20 AS bins
    FROM {{reviewer_metrics}}
    WHERE avg_rating_given IS NOT NULL
)
SELECT * FROM {{equal_bins}}
