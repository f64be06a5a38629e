SELECT lead_id, d, fuente, cc, oc, ai FROM {{clean_leads}}
