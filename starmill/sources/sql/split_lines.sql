-- The delivered lines split into the fifteen review fields. With a tab appended, a field is one of: quoted
-- and possibly followed by more text, opened by a quote that never closes, or plain.
WITH pieces AS (
    SELECT *, regexp_extract_all(line_text || chr(9), '"[^"]*"[^\t]*\t|"[^"]*$|[^\t]*\t') AS raw
    FROM tsv_lines
), fields AS (
    SELECT *, [
        nullif(CASE WHEN regexp_full_match(piece, '"[^"]*"\t') THEN piece[2:-3]
                    WHEN regexp_full_match(piece, '"[^"]*') THEN piece[2:-2]
                    ELSE piece[1:-2] END, '')
        FOR piece IN raw
    ] AS f
    FROM pieces
)
SELECT load_id, source_file, line_no, line_text,
       f[1] AS marketplace, f[2] AS customer_id, f[3] AS review_id, f[4] AS product_id,
       f[5] AS product_parent, f[6] AS product_title, f[7] AS product_category, f[8] AS star_rating,
       f[9] AS helpful_votes, f[10] AS total_votes, f[11] AS vine, f[12] AS verified_purchase,
       f[13] AS review_headline, f[14] AS review_body, f[15] AS review_date
FROM fields
