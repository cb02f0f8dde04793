SELECT asin, review_year, review_month,
       (sum(n) OVER recent)::BIGINT AS rolling_ratings,
       sum(total) OVER recent / sum(n) OVER recent AS rolling_mean,
       (sum(n) OVER so_far)::BIGINT AS ratings_to_date,
       sum(total) OVER so_far / sum(n) OVER so_far AS mean_to_date
FROM {{rated_months}}
WINDOW recent AS (PARTITION BY asin ORDER BY month_no RANGE 11 PRECEDING),
       so_far AS (PARTITION BY asin ORDER BY month_no)
