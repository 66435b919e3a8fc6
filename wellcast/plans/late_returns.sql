SELECT utility_code, period_year, period_month, count(*) AS files,
       count(*) FILTER (WHERE CAST(received_at AT TIME ZONE 'UTC' AS DATE)
                        >= make_date(period_year, period_month, 1) + INTERVAL 3 MONTH) AS late_files,
       count(*) FILTER (WHERE CAST(received_at AT TIME ZONE 'UTC' AS DATE)
                        >= make_date(period_year, period_month, 1) + INTERVAL 3 MONTH) / count(*) AS late_share
FROM submissions GROUP BY utility_code, period_year, period_month
