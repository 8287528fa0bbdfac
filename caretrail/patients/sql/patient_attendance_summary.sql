WITH histories AS (
    SELECT patient_id, count(appointment_id) AS appointments,
        count(*) FILTER (status = 'Completed') AS completed,
        count(*) FILTER (status = 'No-Show') AS no_shows,
        count(DISTINCT provider_id) FILTER (status = 'Completed') AS providers_seen,
        min(scheduled_date) FILTER (status = 'Completed') AS first_visit,
        max(scheduled_date) FILTER (status = 'Completed') AS last_visit,
        string_split(coalesce(
            string_agg(status[1], '' ORDER BY scheduled_date, appointment_id)
                FILTER (status IN ('Completed', 'No-Show') AND scheduled_date IS NOT NULL),
            ''
        ), 'C') AS runs
    FROM patient LEFT JOIN appointments USING (patient_id)
    GROUP BY 1
)
SELECT * EXCLUDE runs, length(list_max(runs)) AS longest_no_show_streak,
    length(runs[-1]) AS current_no_show_streak
FROM histories
