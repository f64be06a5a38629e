SELECT d, fuente, disposition, was_handed_off, ai, sign(oc)::INT AS call_sign,
    count(*) AS leads,
    count(*) FILTER (odoo_won) AS ganados,
    count(*) FILTER (odoo_probability >= 50) AS p50,
    count(*) FILTER (odoo_probability >= 70) AS p70,
    sum(oc)::BIGINT AS llamadas,
    sum(cc)::BIGINT AS chats
FROM {{clean_leads}}
GROUP BY ALL
