SELECT * EXCLUDE (broken), array_to_string(broken, ',') AS broken_rules
FROM {{reviews_with_broken_rules}}
WHERE len(broken) > 0
