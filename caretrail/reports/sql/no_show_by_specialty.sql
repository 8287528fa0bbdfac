SELECT specialty, count(*) AS total, sum(no_show)::BIGINT AS no_shows, avg(no_show) AS no_show_rate
FROM master
WHERE specialty IS NOT NULL
GROUP BY 1
