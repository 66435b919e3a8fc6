WITH per_line AS (
    SELECT submission_id, line_no, count(*) AS c,
           max(CASE WHEN trim(month, E' \t\r\n') IN ('Jan','Feb','Mar','Apr','May','Jun','Jul','Aug','Sep','Oct','Nov','Dec')
                    THEN 0 ELSE 1 END) AS bad
    FROM readings GROUP BY submission_id, line_no
),
per_file AS (
    SELECT submission_id, count(*) AS data_lines, max(c) AS copies, sum(bad) AS invalid_month_lines
    FROM per_line GROUP BY submission_id
)
SELECT s.submission_id, s.declared_rows,
       CAST(coalesce(f.data_lines, 0) AS BIGINT) AS data_lines,
       CAST(coalesce(f.copies, 0) AS BIGINT) AS copies,
       CAST(coalesce(f.invalid_month_lines, 0) AS BIGINT) AS invalid_month_lines,
       s.declared_rows = coalesce(f.data_lines, 0) AS count_matches
FROM submissions s LEFT JOIN per_file f USING (submission_id)
