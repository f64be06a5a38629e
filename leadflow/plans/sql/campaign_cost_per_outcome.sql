WITH credited AS (
    SELECT lead_id, first(campaign_id ORDER BY occurred_at, touch_id) AS campaign_id
    FROM {{clean_touches}} SEMI JOIN ad_campaigns USING (campaign_id)
    WHERE occurred_at <= TIMESTAMP '2024-03-22 15:00'
    GROUP BY lead_id
), outcomes AS (
    SELECT campaign_id, c.source, coalesce(spend, 0) AS spend,
        count(lead_id) AS leads,
        count(*) FILTER (was_handed_off) AS ventas,
        count(*) FILTER (odoo_won) AS ganados
    FROM {{resolve_spend}} c
    LEFT JOIN credited USING (campaign_id)
    LEFT JOIN lead_report USING (lead_id)
    GROUP BY ALL
)
SELECT *,
    if(leads = 0, 0, round(round(spend * 100) / leads) / 100) AS per_lead,
    if(ventas = 0, 0, round(round(spend * 100) / ventas) / 100) AS per_handoff,
    if(ganados = 0, 0, round(round(spend * 100) / ganados) / 100) AS per_win
FROM outcomes
