SELECT
    (row_number() OVER (
        ORDER BY odoo_probability DESC NULLS LAST, last_activity_at DESC NULLS LAST, lead_id
    ))::INT AS position,
    detail.* EXCLUDE (lead_id)
FROM {{lead_detail}} detail JOIN {{clean_leads}} USING (lead_id)
WHERE d = DATE '2024-03-22'
