SELECT
    count(lead_id) AS leads,
    count(lead_id) FILTER (disposition IS NULL) AS activos,
    count(lead_id) FILTER (abandoned) AS abandono,
    count(lead_id) FILTER (disposition = 'duplicate') AS duplicado,
    count(lead_id) FILTER (was_handed_off) AS ventas,
    count(lead_id) FILTER (odoo_won) AS ganados,
    count(*) FILTER (odoo_probability >= 50) AS p50,
    count(*) FILTER (odoo_probability >= 70) AS p70
FROM {{clean_leads}}
