-- The product mart of a relation named silver.
WITH keyed AS (SELECT product_id AS key, star_rating, review_date FROM silver)
SELECT key AS asin, * EXCLUDE (key)
FROM {{rating_figures}}
