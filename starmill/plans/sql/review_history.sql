WITH deliveries AS (
    SELECT *, (marketplace, customer_id, product_id, product_parent, product_title, product_category, star_rating,
               helpful_votes, total_votes, vine, verified_purchase, review_headline, review_body, review_date) AS fields
    FROM (
        SELECT * FROM reviews
        UNION ALL BY NAME
        SELECT * EXCLUDE (load_id, landed_at), landed_at AS ingestion_timestamp FROM {{typed_loads}}
    )
    QUALIFY 1 = row_number() OVER (
        PARTITION BY review_id, ingestion_timestamp
        ORDER BY total_votes DESC, marketplace DESC, customer_id DESC, product_id DESC, product_parent DESC,
                 product_title DESC, product_category DESC, star_rating DESC, helpful_votes DESC, vine DESC,
                 verified_purchase DESC, review_headline DESC, review_body DESC, review_date DESC
    )
), versions AS (
    FROM deliveries
    QUALIFY fields IS DISTINCT FROM lag(fields) OVER (PARTITION BY review_id ORDER BY ingestion_timestamp)
)
SELECT * EXCLUDE (fields, ingestion_timestamp), row_number() OVER timeline::INTEGER AS version_no,
       ingestion_timestamp AS valid_from, lead(ingestion_timestamp) OVER timeline AS valid_to
FROM versions
WINDOW timeline AS (PARTITION BY review_id ORDER BY ingestion_timestamp)
