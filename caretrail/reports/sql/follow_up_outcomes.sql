SELECT outcome, count(*) AS count FROM follow_up WHERE outcome IS NOT NULL GROUP BY 1
