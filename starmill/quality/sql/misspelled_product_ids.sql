WITH products AS (SELECT product_id, count(star_rating) AS ratings FROM reviews GROUP BY product_id)
SELECT odd.product_id, proper.product_id AS proper_id, odd.ratings AS stranded_ratings, proper.ratings AS proper_ratings
FROM products odd
JOIN products proper ON proper.product_id = lpad(upper(trim(odd.product_id, ' ')), 10, '0')
WHERE odd.product_id <> proper.product_id AND regexp_full_match(odd.product_id, ' *[A-Za-z0-9]{1,10} *')
