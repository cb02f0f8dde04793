-- Both layouts of feed batches as Silver rows, without the ingestion time.
SELECT NULL::VARCHAR AS marketplace, reviewerid AS customer_id, review_id, asin AS product_id,
       NULL::VARCHAR AS product_parent, NULL::VARCHAR AS product_title, NULL::VARCHAR AS product_category,
       try_cast(trunc(star_rating) AS INTEGER) AS star_rating,
       try_cast(votes[1] AS INTEGER) AS helpful_votes, try_cast(votes[2] AS INTEGER) AS total_votes,
       NULL::VARCHAR AS vine, CASE verified WHEN true THEN 'Y' WHEN false THEN 'N' END AS verified_purchase,
       review_headline, review_body,
       CASE WHEN regexp_full_match(review_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
            THEN try_cast(review_date AS DATE) END AS review_date
FROM {{union_batches}}
WHERE review_id IS NOT NULL
