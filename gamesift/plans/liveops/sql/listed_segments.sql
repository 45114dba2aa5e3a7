SELECT list_name, distinct_id, arg_max(trim(segment, e' \t\r\n'), entry_id) AS expected_segment
FROM user_lists
WHERE trim(segment, e' \t\r\n') <> ''
GROUP BY ALL
