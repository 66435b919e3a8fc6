WITH h AS (
    SELECT upload_id,
           list_transform(string_split(regexp_replace(regexp_replace(line, '^\x{FEFF}', ''), '\r$', ''), ','),
                          lambda c: CASE replace(lower(trim(c, E' \t\r\n\x0B\x0C')), ' ', '_')
                                    WHEN 'bore_hole' THEN 'borehole'
                                    ELSE replace(lower(trim(c, E' \t\r\n\x0B\x0C')), ' ', '_') END) AS cols
    FROM upload_lines WHERE line_no = 1
),
d AS (
    SELECT l.upload_id, l.line_no, string_split(regexp_replace(l.line, '\r$', ''), ',') AS f, h.cols
    FROM upload_lines l JOIN h USING (upload_id)
    WHERE l.line_no > 1 AND trim(regexp_replace(l.line, '\r$', ''), E' \t\r\n\x0B\x0C') <> ''
),
c AS (
    SELECT upload_id, line_no, len(f) = len(cols) AS ok_count,
           nullif(trim(f[list_position(cols, 'year')], E' \t\r\n\x0B\x0C'), '') AS y,
           nullif(trim(f[list_position(cols, 'month')], E' \t\r\n\x0B\x0C'), '') AS m,
           f[list_position(cols, 'station')] AS s,
           nullif(trim(f[list_position(cols, 'surface')], E' \t\r\n\x0B\x0C'), '') AS su,
           nullif(trim(f[list_position(cols, 'borehole')], E' \t\r\n\x0B\x0C'), '') AS bo
    FROM d
),
t AS (
    SELECT *, CASE WHEN regexp_full_match(y, '[0-9]+') THEN TRY_CAST(y AS INTEGER) END AS year,
           CASE m WHEN 'Jan' THEN 0 WHEN 'Feb' THEN 1 WHEN 'Mar' THEN 2 WHEN 'Apr' THEN 3
                  WHEN 'May' THEN 4 WHEN 'Jun' THEN 5 WHEN 'Jul' THEN 6 WHEN 'Aug' THEN 7
                  WHEN 'Sep' THEN 8 WHEN 'Oct' THEN 9 WHEN 'Nov' THEN 10 WHEN 'Dec' THEN 11 END AS month
    FROM c
)
SELECT upload_id, line_no, year, CAST(month AS INTEGER) AS month,
       CASE WHEN trim(s, E' \t\r\n\x0B\x0C') <> '' THEN s END AS station,
       CASE WHEN regexp_full_match(su, '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)') THEN TRY_CAST(su AS DOUBLE) END AS surface,
       CASE WHEN regexp_full_match(bo, '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)') THEN TRY_CAST(bo AS DOUBLE) END AS borehole
FROM t WHERE ok_count AND year IS NOT NULL AND month IS NOT NULL
