WITH RECURSIVE
routine AS (
    SELECT *, row_number() OVER (PARTITION BY patient_id ORDER BY screening_date, screening_id) AS n
    FROM patient_screenings
    WHERE screening_date IS NOT NULL AND frequency_guideline > 0
),
walk AS (
    SELECT n, screening_id AS next_anchor, next_due, screening_id, patient_id, screening_date,
        NULL::BIGINT AS anchor_screening_id, NULL::DATE AS due_date, false AS is_early
    FROM routine
    WHERE n = 1
    UNION ALL
    SELECT r.n,
        if(r.screening_date < w.next_due, w.next_anchor, r.screening_id),
        if(r.screening_date < w.next_due, w.next_due, r.next_due),
        r.screening_id, r.patient_id, r.screening_date,
        w.next_anchor, w.next_due, r.screening_date < w.next_due
    FROM walk w JOIN routine r ON r.patient_id = w.patient_id AND r.n = w.n + 1
)
SELECT * EXCLUDE (n, next_anchor, next_due) FROM walk
