SELECT days, lead_id, first_contact_at, d, fuente
FROM {{clean_leads}}
JOIN (VALUES (7), (21)) windows(days) ON d > DATE '2024-03-22' - days
