WITH silver AS {{typed_tsv_lines}}
SELECT * FROM {{rejection_ranking}}
