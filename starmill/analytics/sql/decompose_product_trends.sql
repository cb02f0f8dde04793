WITH kept AS (
    FROM {{valid_ratings}} WHERE asin IS NOT NULL AND plausible
), chosen AS (
    SELECT asin, generate_series(min(month_no), max(month_no)) AS months
    FROM kept GROUP BY asin ORDER BY count(*) DESC, asin LIMIT 30
), series AS (
    SELECT asin, month_no, count(star_rating) AS ratings
    FROM (SELECT asin, unnest(months) AS month_no FROM chosen) LEFT JOIN kept USING (asin, month_no)
    GROUP BY ALL
), smoothed AS (
    SELECT asin, (month_no // 12)::INTEGER AS review_year, (month_no % 12 + 1)::INTEGER AS review_month, ratings,
           CASE WHEN count(*) OVER wide = 13
                THEN (sum(ratings) OVER wide + sum(ratings) OVER narrow) / 24 END AS trend
    FROM series
    WINDOW wide AS (PARTITION BY asin ORDER BY month_no ROWS BETWEEN 6 PRECEDING AND 6 FOLLOWING),
           narrow AS (PARTITION BY asin ORDER BY month_no ROWS BETWEEN 5 PRECEDING AND 5 FOLLOWING)
)
SELECT *, avg(ratings / nullif(trend, 0)) OVER (PARTITION BY asin, review_month) AS seasonal_factor
FROM smoothed
