SELECT result, count(*) AS n, round(1000 * count(*) / (SELECT count(*) FROM screening)) / 10 AS pct
FROM screening
GROUP BY 1
