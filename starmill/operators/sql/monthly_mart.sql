-- The monthly mart of a relation named silver.
WITH keyed AS (
    SELECT {asin: product_id, month: date_trunc('month', review_date)} AS key, star_rating, review_date
    FROM silver
    WHERE review_date IS NOT NULL
)
SELECT key.asin AS asin, year(key.month)::INTEGER AS review_year, month(key.month)::INTEGER AS review_month,
       total_reviews AS monthly_reviews, avg_rating AS monthly_avg_rating
FROM {{rating_figures}}
