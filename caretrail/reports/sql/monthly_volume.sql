SELECT year_month, count(*) AS appointments, sum(completed)::BIGINT AS completed,
    sum(no_show)::BIGINT AS no_shows
FROM master
GROUP BY 1
