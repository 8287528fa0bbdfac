SELECT specialty, count(*) AS screenings, sum(m.abnormal)::BIGINT AS abnormal,
    avg(m.abnormal) AS abnormal_rate
FROM master m
WHERE completed = 1 AND specialty IS NOT NULL
GROUP BY 1
