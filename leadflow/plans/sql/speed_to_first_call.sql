SELECT fuente,
    CASE
        WHEN wait IS NULL THEN 'never'
        WHEN wait < INTERVAL 15 MINUTE THEN 'under_15m'
        WHEN wait < INTERVAL 1 HOUR THEN 'under_1h'
        WHEN wait < INTERVAL 4 HOUR THEN 'under_4h'
        WHEN wait < INTERVAL 24 HOUR THEN 'under_24h'
        ELSE 'later'
    END AS wait_band,
    count(*) AS leads,
    count(*) FILTER (was_handed_off) AS ventas,
    count(*) FILTER (disposition = 'no_answer') AS no_answer,
    count(*) FILTER (odoo_won) AS ganados
FROM {{first_call_waits}}
GROUP BY ALL
