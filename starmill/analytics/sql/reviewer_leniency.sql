WITH compared AS (
    SELECT reviewerID, star_rating,
           (sum(star_rating) OVER product - sum(star_rating) OVER own)
               / nullif(count(*) OVER product - count(*) OVER own, 0) AS benchmark
    FROM {{valid_ratings}}
    WHERE asin IS NOT NULL AND reviewerID IS NOT NULL
    WINDOW product AS (PARTITION BY asin), own AS (PARTITION BY asin, reviewerID)
)
SELECT reviewerID, count(*) AS ratings, sum(star_rating) / count(*) AS own_mean, avg(benchmark) AS others_mean,
       CASE WHEN round(own_mean - others_mean, 6) >= 0.5 THEN 'lenient'
            WHEN round(own_mean - others_mean, 6) <= -0.5 THEN 'severe'
            ELSE 'neutral' END AS stance
FROM compared
WHERE benchmark IS NOT NULL
GROUP BY reviewerID
HAVING count(*) >= 3
