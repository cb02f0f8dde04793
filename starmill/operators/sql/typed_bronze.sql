-- The rows of a relation named bronze, with ratings, votes and dates typed.
SELECT * EXCLUDE (numbers) REPLACE (
    numbers[1] AS star_rating,
    numbers[2] AS helpful_votes,
    numbers[3] AS total_votes,
    CASE WHEN regexp_full_match(review_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND review_date >= '0001'
         THEN try_cast(review_date AS DATE) END AS review_date
)
FROM (
    SELECT *, [
        CASE WHEN regexp_full_match(raw, '[\s\v]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)[\s\v]*')
             THEN try_cast(regexp_replace(raw, '(?s)[\s\v]*([+-]?)([0-9]*).*', '\10\2') AS INTEGER) END
        FOR raw IN [star_rating, helpful_votes, total_votes]
    ] AS numbers
    FROM bronze
)
