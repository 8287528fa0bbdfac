WITH
states AS (
    SELECT DISTINCT appointment_id, updated_at, change_id, change_type = 'D' AS deleted,
        if(deleted, [], [coalesce(status, 'Scheduled'), scheduled_date]) AS state
    FROM appointment_feed
),
run_starts AS (
    SELECT *
    FROM states
    QUALIFY state IS DISTINCT FROM
        lag(state) OVER (PARTITION BY appointment_id ORDER BY updated_at, change_id)
),
runs AS (
    SELECT *,
        lead(updated_at) OVER (PARTITION BY appointment_id ORDER BY updated_at, change_id) AS ended
    FROM run_starts
)
SELECT appointment_id,
    (row_number() OVER (PARTITION BY appointment_id ORDER BY updated_at, change_id))::INTEGER
        AS version_no,
    state[1] AS status, state[2] AS scheduled_date,
    updated_at AS valid_from, ended AS valid_to, ended IS NULL AS is_current
FROM runs
WHERE NOT deleted
