-- The delivered lines as Silver rows, without the ingestion time.
WITH bronze AS (FROM {{tsv_fields}} WHERE review_id IS NOT NULL)
FROM {{typed_bronze}}
