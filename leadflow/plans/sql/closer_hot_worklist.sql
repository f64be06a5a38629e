SELECT cerrador,
    (row_number() OVER (
        PARTITION BY cerrador
        ORDER BY odoo_probability DESC, last_activity_at DESC NULLS LAST, lead_id
    ))::INT AS position,
    lead_id, ref, odoo_probability, last_activity_at, odoo_probability >= 70 AS very_hot
FROM {{lead_detail}} JOIN lead_report USING (lead_id)
WHERE disposition IS NULL AND odoo_won IS NOT TRUE AND odoo_probability >= 50
QUALIFY position <= 20
