-- The new loads as Silver rows, still with the columns of their delivery.
WITH bronze AS (FROM bronze_reviews WHERE review_id IS NOT NULL)
FROM {{typed_bronze}}
