SELECT count(DISTINCT screening_id) AS total_abnormal,
    count(DISTINCT follow_up_id) AS received_follow_up,
    round(1000 * received_follow_up / nullif(total_abnormal, 0)) / 10 AS follow_up_completion_pct
FROM screenings LEFT JOIN follow_up USING (screening_id)
WHERE is_abnormal
