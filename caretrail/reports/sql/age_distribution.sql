SELECT age_group, count(*) AS screenings
FROM master
WHERE completed = 1 AND age_group IS NOT NULL
GROUP BY 1
