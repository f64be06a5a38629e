SELECT fuente, disposition, count(*) AS leads, count(*) FILTER (odoo_won) AS ganados,
    count(*) / sum(count(*)) OVER (PARTITION BY fuente) AS share,
    abandoned AS funnel_abandoned,
    disposition <> 'duplicate' AS flow_abandoned
FROM {{clean_leads}}
WHERE disposition IS NOT NULL
GROUP BY fuente, disposition, abandoned
