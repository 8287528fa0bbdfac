SELECT status, count(*) AS count FROM master WHERE status IS NOT NULL GROUP BY 1
