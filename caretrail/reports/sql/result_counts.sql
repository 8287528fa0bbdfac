SELECT result, count(*) AS count FROM screening WHERE result IS NOT NULL GROUP BY 1
