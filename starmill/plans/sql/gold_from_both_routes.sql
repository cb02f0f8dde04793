WITH silver AS (
    SELECT product_id, star_rating, review_date, false AS from_feed FROM {{typed_tsv_lines}}
    UNION ALL
    SELECT asin, try_cast(trunc(star_rating) AS INTEGER),
           CASE WHEN regexp_full_match(review_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                THEN try_cast(review_date AS DATE) END,
           true
    FROM {{scan_json_lines}}
    WHERE review_id IS NOT NULL
), routes AS (
    SELECT product_id, count(star_rating) FILTER (from_feed) AS feed_reviews FROM silver GROUP BY product_id
)
SELECT asin, total_reviews, feed_reviews, avg_rating, rejection_rate_pct, first_review_date, last_review_date
FROM {{product_mart}} JOIN routes ON asin IS NOT DISTINCT FROM product_id
