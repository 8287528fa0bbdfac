SELECT 'monthly_appointments' AS panel, year_month AS label, count(*) AS n FROM master GROUP BY 2
UNION ALL SELECT 'monthly_completed', year_month, sum(completed)::BIGINT FROM master GROUP BY 2
UNION ALL SELECT 'monthly_no_shows', year_month, sum(no_show)::BIGINT FROM master GROUP BY 2
UNION ALL SELECT 'status', status, count(*) FROM master WHERE status IS NOT NULL GROUP BY 2
UNION ALL SELECT 'result', result, count(*) FROM screening WHERE result IS NOT NULL GROUP BY 2
UNION ALL SELECT 'outcome', outcome, count(*) FROM follow_up WHERE outcome IS NOT NULL GROUP BY 2
