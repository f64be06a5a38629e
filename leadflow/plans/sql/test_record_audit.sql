SELECT fuente, reason, count(*) AS leads,
    count(*) FILTER (was_handed_off) AS ventas,
    count(*) FILTER (odoo_won) AS ganados,
    count(*) / sum(count(*)) OVER (PARTITION BY fuente) AS share
FROM {{judged_rows}}
WHERE origin = 'lead'
GROUP BY fuente, reason
