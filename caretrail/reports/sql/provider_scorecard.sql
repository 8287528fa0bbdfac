SELECT *, printf('%.1f%%', no_show_rate * 100) AS no_show_text,
    coalesce(printf('%.1f%%', abnormal_rate * 100), '—') AS abnormal_text
FROM workloads
