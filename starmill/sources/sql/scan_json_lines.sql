SELECT line_no,
       CASE WHEN json_type(record, '$.review_id') = 'VARCHAR' THEN record ->> '$.review_id' END AS review_id,
       CASE WHEN json_type(record, '$.asin') = 'VARCHAR' THEN record ->> '$.asin' END AS asin,
       CASE WHEN json_type(record, '$.reviewerID') = 'VARCHAR' THEN record ->> '$.reviewerID' END AS reviewerID,
       CASE WHEN json_type(record, '$.star_rating') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
            THEN (record ->> '$.star_rating')::DOUBLE END AS star_rating,
       CASE WHEN json_type(record, '$.review_date') = 'VARCHAR' THEN record ->> '$.review_date' END AS review_date,
       CASE WHEN json_type(record, '$.votes[0]') IN ('BIGINT', 'UBIGINT')
            THEN try_cast(record ->> '$.votes[0]' AS BIGINT) END AS helpful_votes,
       CASE WHEN json_type(record, '$.votes[1]') IN ('BIGINT', 'UBIGINT')
            THEN try_cast(record ->> '$.votes[1]' AS BIGINT) END AS total_votes,
       CASE WHEN json_type(record, '$.verified') = 'BOOLEAN'
            THEN (record ->> '$.verified')::BOOLEAN END AS verified,
       CASE WHEN json_type(record, '$.edition.binding') = 'VARCHAR'
            THEN record ->> '$.edition.binding' END AS binding,
       CASE WHEN json_type(record, '$.review_body') = 'VARCHAR' THEN record ->> '$.review_body' END AS review_body
FROM {{feed_records}}
