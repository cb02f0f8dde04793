SELECT asin, count(*) AS ratings,
       count(*) FILTER (star_rating <= 2) AS low_ratings, count(*) FILTER (star_rating >= 4) AS high_ratings,
       sum(star_rating) / count(*) AS mean_rating,
       sqrt(count(*) * sum(star_rating * star_rating) - sum(star_rating) * sum(star_rating)) / count(*)
           AS rating_stddev,
       10 * low_ratings >= 3 * ratings AND 10 * high_ratings >= 3 * ratings AS polarized
FROM {{valid_ratings}}
WHERE asin IS NOT NULL
GROUP BY asin
HAVING count(*) >= 15
