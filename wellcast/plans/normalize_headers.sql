SELECT upload_id, cols AS columns, len(list_distinct(cols)) < len(cols) AS collision
FROM (
    SELECT upload_id,
           list_transform(string_split(regexp_replace(regexp_replace(min(line), '^\x{FEFF}', ''), '\r$', ''), ','),
                          lambda c: replace(lower(trim(c, E' \t\r\n\x0B\x0C')), ' ', '_')) AS cols
    FROM upload_lines WHERE line_no = 1 GROUP BY upload_id
)
