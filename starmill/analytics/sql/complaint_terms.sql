WITH rated AS (
    SELECT product_id AS asin, star_rating <= 2 AS rejection,
           translate(concat_ws(' ', review_headline, review_body),
                     'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS text
    FROM reviews
    WHERE product_id IS NOT NULL AND star_rating IS NOT NULL
), terms AS (
    SELECT asin, rejection, unnest(list_distinct(regexp_extract_all(text, '\pL+'))) AS term FROM rated
), complaints AS (
    SELECT term FROM terms GROUP BY term
    HAVING count(*) FILTER (rejection) * (SELECT count(*) FROM rated WHERE NOT rejection)
        >= 2 * count(*) FILTER (NOT rejection) * (SELECT count(*) FROM rated WHERE rejection)
), usage AS (
    SELECT asin, term, count(*) FILTER (rejection) AS in_rejections, count(*) FILTER (NOT rejection) AS in_others
    FROM terms
    WHERE term IN (FROM complaints) AND asin IN (SELECT asin FROM rated GROUP BY asin HAVING count(*) >= 15)
    GROUP BY asin, term
)
SELECT asin, row_number() OVER (PARTITION BY asin ORDER BY in_rejections DESC, term)::INTEGER AS place,
       term, in_rejections, in_others
FROM usage
WHERE in_rejections > 0
QUALIFY place <= 5
