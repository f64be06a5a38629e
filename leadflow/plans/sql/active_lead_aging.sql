WITH idle AS (
    SELECT *, TIMESTAMP '2024-03-22 15:00' - coalesce(last_activity_at, first_contact_at) AS span
    FROM {{clean_leads}}
    WHERE disposition IS NULL AND odoo_won IS NOT TRUE
)
SELECT fuente, coalesce(odoo_stage, '(sin etapa)') AS etapa,
    CASE
        WHEN span IS NULL THEN 'unknown'
        WHEN span < INTERVAL 1 DAY THEN 'under_1d'
        WHEN span < INTERVAL 7 DAY THEN 'under_7d'
        WHEN span < INTERVAL 21 DAY THEN 'under_21d'
        ELSE 'older'
    END AS idle_band,
    count(*) AS leads,
    count(*) FILTER (oc = 0) AS never_called,
    count(*) FILTER (odoo_probability >= 50) AS hot
FROM idle
GROUP BY ALL
