SELECT screening_id, appointment_id, screening_date, screening_date + 90 AS deadline,
    min(follow_up_date) FILTER (follow_up_date > screening_date + 90) AS late_follow_up_date,
    if(late_follow_up_date IS NULL, 'open', 'closed_late') AS alert_state
FROM screenings LEFT JOIN follow_ups USING (screening_id)
WHERE is_abnormal AND screening_date + 90 < DATE '2025-06-01'
GROUP BY 1, 2, 3
HAVING count(*) FILTER (follow_up_date BETWEEN screening_date AND screening_date + 90) = 0
