SELECT grouping(fuente, month, ai)::INT AS level, fuente, month, ai,
    count(lead_id) AS leads,
    count(lead_id) FILTER (disposition IS NULL) AS activos,
    count(lead_id) FILTER (abandoned) AS abandono,
    count(lead_id) FILTER (disposition = 'duplicate') AS duplicado,
    count(lead_id) FILTER (was_handed_off) AS ventas,
    count(lead_id) FILTER (odoo_won) AS ganados
FROM (SELECT *, date_trunc('month', d)::DATE AS month FROM {{clean_leads}})
GROUP BY CUBE (fuente, month, ai)
HAVING count(*) > 0
