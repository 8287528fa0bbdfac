SELECT strftime(screening_date, '%Y-%m') AS screening_month,
    count(*) AS screenings,
    count(*) FILTER (is_abnormal) AS abnormal,
    count(*) FILTER (is_abnormal) / count(*) AS abnormal_rate,
    count(*) FILTER (created_at IS NULL OR created_at < '2025-03-01') AS initial_screenings,
    if(max(created_at) >= '2025-03-01', strftime(max(created_at), '%Y-%m'), 'initial') AS last_load
FROM (SELECT DISTINCT * FROM screenings)
GROUP BY 1
