WITH history AS (
    SELECT *, sum(n) OVER earlier AS earlier_n, sum(total) OVER earlier AS earlier_total
    FROM {{rated_months}}
    WINDOW earlier AS (PARTITION BY asin ORDER BY month_no ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
)
SELECT asin, review_year, review_month, n AS month_ratings, total / n AS month_mean,
       earlier_n::BIGINT AS earlier_ratings, earlier_total / earlier_n AS earlier_mean
FROM history
WHERE n >= 3 AND earlier_n >= 15 AND total * earlier_n <= (earlier_total - earlier_n) * n
