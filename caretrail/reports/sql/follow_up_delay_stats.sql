SELECT median(days_to_follow_up) AS median_days, avg(days_to_follow_up) AS mean_days,
    min(days_to_follow_up) AS min_days, max(days_to_follow_up) AS max_days
FROM follow_up_gaps
