WITH silver AS (FROM reviews)
SELECT * FROM {{monthly_mart}}
