WITH added AS {{typed_loads}}, silver AS (
    SELECT product_id, star_rating, review_date FROM reviews
    UNION ALL
    SELECT product_id, star_rating, review_date FROM added
)
SELECT * FROM {{product_mart}}
