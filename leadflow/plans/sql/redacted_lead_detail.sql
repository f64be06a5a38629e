WITH numbers AS (
    SELECT lead_id, right(regexp_replace(unnest([customer_phone, contact_key]), '\D', '', 'g'), 7) AS ending
    FROM {{clean_leads}}
), shown AS (
    FROM {{clean_leads}}
    UNPIVOT (text FOR name IN (odoo_lead_id, source, odoo_stage, disposition, odoo_salesperson))
), found AS (
    SELECT lead_id, published_column FROM {{privacy_leak_audit}}
    UNION
    SELECT lead_id, name FROM shown JOIN numbers USING (lead_id)
    WHERE length(ending) = 7 AND contains(regexp_replace(text, '[^\pL0-9]', '', 'g'), ending)
), leaks AS (
    SELECT lead_id, list(published_column) AS hidden FROM found GROUP BY lead_id
)
SELECT * EXCLUDE (hidden) REPLACE (
    if('odoo_lead_id' IN hidden, '(oculto)', ref) AS ref,
    if('source' IN hidden, '(oculto)', fuente) AS fuente,
    if('odoo_stage' IN hidden, '(oculto)', etapa) AS etapa,
    if('disposition' IN hidden, '(oculto)', estatus) AS estatus,
    if('odoo_salesperson' IN hidden, '(oculto)', cerrador) AS cerrador
)
FROM {{lead_detail}} LEFT JOIN leaks USING (lead_id)
