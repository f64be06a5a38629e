WITH handed AS (
    SELECT *, disposition IS NULL AND odoo_won IS NOT TRUE AS is_open
    FROM {{lead_detail}} JOIN lead_report USING (lead_id)
    WHERE was_handed_off
)
SELECT cerrador, count(*) AS handoffs, count(*) FILTER (odoo_won) AS ganados,
    ganados / handoffs AS win_rate,
    count(*) FILTER (is_open) AS open_leads,
    count(*) FILTER (is_open AND odoo_probability >= 50) AS open_hot,
    coalesce(sum(odoo_probability / 100) FILTER (is_open), 0) AS expected_wins
FROM handed
GROUP BY cerrador
