WITH added AS {{typed_loads}}, silver AS (
    SELECT product_id, star_rating, review_date FROM reviews
    UNION ALL
    SELECT product_id, star_rating, review_date FROM added
)
SELECT *, EXISTS (
    FROM added WHERE year(added.review_date) = review_year AND month(added.review_date) = review_month
) AS refreshed
FROM {{monthly_mart}}
