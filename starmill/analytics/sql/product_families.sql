WITH RECURSIVE editions AS (
    SELECT DISTINCT product_id, product_parent FROM reviews WHERE product_id IS NOT NULL
), reachable(asin, relative) AS (
    SELECT product_id, product_id FROM editions
    UNION
    SELECT asin, sibling.product_id
    FROM reachable
    JOIN editions own ON own.product_id = relative
    JOIN editions sibling ON sibling.product_parent = own.product_parent
), members AS (
    SELECT asin, min(relative) AS family_id FROM reachable GROUP BY asin
), families AS (
    SELECT family_id, count(DISTINCT asin) AS family_products, count(star_rating) AS family_ratings,
           sum(star_rating) / count(star_rating) AS family_mean
    FROM members JOIN reviews ON product_id = asin
    GROUP BY family_id
)
SELECT asin, families.* FROM members JOIN families USING (family_id)
