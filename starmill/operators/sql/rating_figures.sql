-- The published figures per "key" of a relation named keyed. A mean is rounded in integers, halves away from
-- zero; a rate is rounded from the shortest decimal form of its double.
SELECT key,
       n AS total_reviews,
       (sign(total) * ((200 * abs(total) + n) // (2 * n)))::DOUBLE / 100 AS avg_rating,
       total::BIGINT AS sum_rating,
       (round((low / nullif(n, 0) * 100)::VARCHAR::DECIMAL(38, 25), 2) * 100)::BIGINT / 100 AS rejection_rate_pct,
       first_review_date,
       last_review_date
FROM (
    SELECT key, count(star_rating) AS n, sum(star_rating) AS total,
           count(*) FILTER (star_rating <= 2) AS low,
           min(review_date) AS first_review_date, max(review_date) AS last_review_date
    FROM keyed
    GROUP BY key
)
