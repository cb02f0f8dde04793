SELECT *, list_sort(list_filter([
    CASE WHEN review_id IS NULL THEN 'review_missing' END,
    CASE WHEN ingestion_timestamp IS NULL THEN 'audit_missing' END,
    CASE WHEN product_id IS NULL THEN 'product_missing' END,
    CASE WHEN product_id NOT SIMILAR TO '[A-Z0-9]{10}' THEN 'product_format' END,
    CASE WHEN customer_id NOT SIMILAR TO '[A-Za-z0-9]+' OR product_parent NOT SIMILAR TO '[A-Za-z0-9]+'
         THEN 'id_format' END,
    CASE WHEN marketplace NOT SIMILAR TO '[A-Z][A-Z]' THEN 'marketplace_code' END,
    CASE WHEN product_category <> 'Books' THEN 'category' END,
    CASE WHEN star_rating NOT IN (1, 2, 3, 4, 5) THEN 'rating_range' END,
    CASE WHEN helpful_votes < 0 THEN 'helpful_negative' END,
    CASE WHEN total_votes < helpful_votes THEN 'votes_order' END,
    CASE WHEN vine NOT IN ('Y', 'N') THEN 'vine_flag' END,
    CASE WHEN verified_purchase NOT IN ('Y', 'N') THEN 'verified_flag' END,
    CASE WHEN review_date NOT BETWEEN DATE '1990-01-01' AND make_timestamp(epoch_us(ingestion_timestamp))::DATE
         THEN 'date_range' END
], lambda name: name IS NOT NULL)) AS broken
FROM reviews
