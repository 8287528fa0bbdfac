SELECT facility_type, count(*) AS appointments, avg(no_show) AS no_show_rate
FROM master
WHERE facility_type IS NOT NULL
GROUP BY 1
