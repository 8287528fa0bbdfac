SELECT education_level, count(*) AS total_appts, sum(m.completed)::BIGINT AS completed,
    avg(m.completed) AS completion_rate
FROM master m
WHERE education_level IS NOT NULL
GROUP BY 1
