SELECT *
FROM (
    SELECT * FROM reviews
    UNION ALL BY NAME
    SELECT * EXCLUDE (load_id, landed_at), landed_at AS ingestion_timestamp FROM {{typed_loads}}
)
QUALIFY 1 = row_number() OVER (
    PARTITION BY review_id
    ORDER BY ingestion_timestamp DESC, total_votes DESC, marketplace DESC, customer_id DESC, product_id DESC,
             product_parent DESC, product_title DESC, product_category DESC, star_rating DESC,
             helpful_votes DESC, vine DESC, verified_purchase DESC, review_headline DESC, review_body DESC,
             review_date DESC
)
