-- The fifteen review fields of the delivered lines that are neither a header nor blank.
SELECT * EXCLUDE (load_id, source_file, line_no, line_text)
FROM {{split_lines}}
WHERE line_no <> 1 AND regexp_matches(line_text, '[^ \t]')
