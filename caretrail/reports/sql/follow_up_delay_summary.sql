SELECT round(avg(days_to_follow_up)) AS avg_days_to_followup, min(days_to_follow_up) AS min_days,
    max(days_to_follow_up) AS max_days, count(days_to_follow_up) AS follow_ups_with_date
FROM follow_up_gaps
