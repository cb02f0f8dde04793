WITH classed AS (
    SELECT load_id, CASE WHEN star_rating BETWEEN 1 AND 5 THEN star_rating ELSE 0 END AS class
    FROM (SELECT load_id, star_rating FROM {{typed_loads}} UNION ALL SELECT NULL, star_rating FROM reviews)
), shares AS (
    SELECT load_id, reviews,
           ((SELECT count(*) FROM classed c WHERE c.load_id = l.load_id AND c.class = k.class) + 0.5)
               / (reviews + 3) AS seen,
           ((SELECT count(*) FROM classed c WHERE c.load_id IS NULL AND c.class = k.class) + 0.5)
               / (SELECT count(*) + 3 FROM reviews) AS usual
    FROM (SELECT load_id, count(*) AS reviews FROM classed WHERE load_id IS NOT NULL GROUP BY load_id) l,
         unnest(range(6)) k(class)
)
SELECT load_id, reviews, sum((seen - usual) * ln(seen / usual)) AS stability_index, stability_index < 0.1 AS passed
FROM shares
GROUP BY load_id, reviews
