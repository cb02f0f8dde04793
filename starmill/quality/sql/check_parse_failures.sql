WITH bronze AS (FROM bronze_reviews), delivered AS (
    SELECT count(*) AS total,
           [count(star_rating), count(helpful_votes), count(total_votes), count(review_date)] AS present
    FROM bronze
), typed AS (
    SELECT [count(star_rating), count(helpful_votes), count(total_votes), count(review_date)] AS good
    FROM {{typed_bronze}}
), counts AS (
    SELECT unnest(['star_rating', 'helpful_votes', 'total_votes', 'review_date']) AS column_name, total,
           unnest(present) AS present, unnest((SELECT good FROM typed)) AS parsed
    FROM delivered
)
SELECT column_name, total - present AS missing, parsed, present - parsed AS failed, present = parsed AS passed
FROM counts
