-- The count n and the sum of valid ratings per product and month.
SELECT asin, review_year, review_month, month_no, count(*) AS n, sum(star_rating) AS total
FROM {{valid_ratings}}
WHERE asin IS NOT NULL AND month_no IS NOT NULL
GROUP BY ALL
