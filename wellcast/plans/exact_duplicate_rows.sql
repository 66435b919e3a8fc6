SELECT submission_id, line_no, copies FROM (
SELECT submission_id, line_no, station, year, month, surface, borehole, utility_code, received_at, count(*) AS copies
FROM readings GROUP BY ALL HAVING count(*) > 1)
