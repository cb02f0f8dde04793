WITH names AS (
    SELECT unnest(['marketplace', 'customer_id', 'review_id', 'product_id', 'product_parent', 'product_title',
                   'product_category', 'star_rating', 'helpful_votes', 'total_votes', 'vine', 'verified_purchase',
                   'review_headline', 'review_body', 'review_date']) AS column_name
), counts AS (
    SELECT column_name, value, count(*) AS n,
           CASE WHEN column_name IN ('star_rating', 'helpful_votes', 'total_votes') THEN value::BIGINT END AS number
    FROM (SELECT COLUMNS(* EXCLUDE (ingestion_timestamp))::VARCHAR FROM reviews)
    UNPIVOT (value FOR column_name IN (COLUMNS(*)))
    GROUP BY column_name, value
)
SELECT column_name, coalesce(sum(n), 0)::BIGINT AS filled_rows,
       (SELECT count(*) FROM reviews) - filled_rows AS null_rows,
       coalesce(sum(n) FILTER (regexp_full_match(value, '[ \t\r\n]*')), 0)::BIGINT AS blank_rows,
       count(value) AS distinct_values,
       first(value ORDER BY number, value) AS min_value, last(value ORDER BY number, value) AS max_value,
       first(value ORDER BY n DESC, number, value) AS top_value, coalesce(max(n), 0) AS top_rows
FROM names LEFT JOIN counts USING (column_name)
GROUP BY column_name
