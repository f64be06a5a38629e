WITH feed AS (
    SELECT * FROM lead_changes
    WHERE changed_at <= TIMESTAMP '2024-03-22 15:00'
    QUALIFY row_number() OVER (PARTITION BY lead_id ORDER BY changed_at DESC, change_id DESC) = 1
), compared AS (
    SELECT f.lead_id, change_id, op, t.lead_id IS NOT NULL AS in_table,
        concat_ws(',',
            if(f.first_contact_at IS DISTINCT FROM t.first_contact_at, 'first_contact_at', NULL),
            if(f.last_activity_at IS DISTINCT FROM t.last_activity_at, 'last_activity_at', NULL),
            if(f.source IS DISTINCT FROM t.source, 'source', NULL),
            if(f.disposition IS DISTINCT FROM t.disposition, 'disposition', NULL),
            if(f.was_handed_off IS DISTINCT FROM t.was_handed_off, 'was_handed_off', NULL),
            if(f.ai_handled IS DISTINCT FROM t.ai_handled, 'ai_handled', NULL),
            if(f.conversation_count IS DISTINCT FROM t.conversation_count,
                'conversation_count', NULL),
            if(f.outbound_call_count IS DISTINCT FROM t.outbound_call_count,
                'outbound_call_count', NULL),
            if(f.customer_name IS DISTINCT FROM t.customer_name, 'customer_name', NULL),
            if(f.customer_phone IS DISTINCT FROM t.customer_phone, 'customer_phone', NULL),
            if(f.customer_email IS DISTINCT FROM t.customer_email, 'customer_email', NULL),
            if(f.contact_key IS DISTINCT FROM t.contact_key, 'contact_key', NULL),
            if(f.odoo_lead_id IS DISTINCT FROM t.odoo_lead_id, 'odoo_lead_id', NULL),
            if(f.odoo_stage IS DISTINCT FROM t.odoo_stage, 'odoo_stage', NULL),
            if(f.odoo_probability IS DISTINCT FROM t.odoo_probability, 'odoo_probability', NULL),
            if(f.odoo_won IS DISTINCT FROM t.odoo_won, 'odoo_won', NULL),
            if(f.odoo_salesperson IS DISTINCT FROM t.odoo_salesperson, 'odoo_salesperson', NULL)
        ) AS differing
    FROM feed f LEFT JOIN lead_report t USING (lead_id)
)
SELECT lead_id, change_id,
    CASE
        WHEN op = 'delete' THEN if(in_table, 'not_deleted', NULL)
        WHEN NOT in_table THEN 'missing_in_table'
        WHEN differing <> '' THEN 'values_differ'
    END AS problem,
    if(problem = 'values_differ', differing, NULL) AS differing_columns
FROM compared
WHERE problem IS NOT NULL
