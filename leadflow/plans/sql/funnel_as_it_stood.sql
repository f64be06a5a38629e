WITH spans AS (
    SELECT *, lead(changed_at) OVER (PARTITION BY lead_id ORDER BY nth) AS replaced_at
    FROM {{ordered_changes}}
)
SELECT run_id, run_at,
    count(lead_id) AS leads,
    count(lead_id) FILTER (disposition IS NULL) AS activos,
    count(lead_id) FILTER (abandoned) AS abandono,
    count(lead_id) FILTER (disposition = 'duplicate') AS duplicado,
    count(lead_id) FILTER (was_handed_off) AS ventas,
    count(lead_id) FILTER (odoo_won) AS ganados
FROM report_runs
LEFT JOIN (SELECT * FROM spans WHERE counts)
    ON changed_at <= run_at AND run_at < coalesce(replaced_at, TIMESTAMP 'infinity')
GROUP BY ALL
