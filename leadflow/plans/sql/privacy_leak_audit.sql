WITH texts AS (
    SELECT lead_id, name,
        translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS text,
        name IN ('customer_name', 'customer_phone', 'customer_email', 'contact_key') AS is_private
    FROM {{clean_leads}}
    UNPIVOT (text FOR name IN (
        odoo_lead_id, source, odoo_stage, disposition, odoo_salesperson,
        customer_name, customer_phone, customer_email, contact_key
    ))
)
SELECT lead_id, shown.name AS published_column, secret.name AS private_column
FROM texts shown JOIN texts secret USING (lead_id)
WHERE secret.is_private AND NOT shown.is_private
    AND length(trim(secret.text, ' ')) >= 7 AND contains(shown.text, trim(secret.text, ' '))
