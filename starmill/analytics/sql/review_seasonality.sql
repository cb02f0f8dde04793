WITH months AS (
    SELECT review_year, review_month, count(*) AS ratings, sum(star_rating) / count(*) AS mean_rating
    FROM {{valid_ratings}}
    WHERE month_no IS NOT NULL
    GROUP BY ALL
)
SELECT this.*, this.ratings / sum(this.ratings) OVER (PARTITION BY this.review_year) AS share_of_year,
       this.ratings / prior.ratings AS ratio_to_last_year
FROM months this
LEFT JOIN months prior ON prior.review_year = this.review_year - 1 AND prior.review_month = this.review_month
