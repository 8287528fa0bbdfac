SELECT * FROM workloads ORDER BY total_appointments DESC, provider_name, specialty LIMIT 15
