WITH counts AS (
    SELECT count(*) AS checked,
        count(*) FILTER (first_contact_at IS NULL) AS no_first_contact,
        count(*) FILTER (first_contact_at > TIMESTAMP '2024-03-22 15:00') AS future_first_contact,
        count(*) FILTER (last_activity_at < first_contact_at) AS activity_before_contact,
        count(*) FILTER (cc < 0 OR oc < 0) AS negative_counter,
        count(*) FILTER (odoo_probability < 0 OR odoo_probability > 100) AS probability_range,
        count(*) FILTER (was_handed_off IS NULL) AS handoff_unknown,
        count(*) FILTER (NOT abandoned AND disposition <> 'duplicate') AS unclassified_disposition,
        count(*) FILTER (disposition = 'won' AND odoo_won IS NOT TRUE) AS won_without_flag,
        count(*) FILTER (odoo_lead_id <> '' AND sharers > 1) AS shared_crm_id
    FROM (SELECT *, count(*) OVER (PARTITION BY odoo_lead_id) AS sharers FROM {{clean_leads}})
)
SELECT check_name, checked, failed
FROM (UNPIVOT counts ON COLUMNS(* EXCLUDE (checked)) INTO NAME check_name VALUE failed)
