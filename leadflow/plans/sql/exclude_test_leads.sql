SELECT * FROM lead_report SEMI JOIN {{clean_leads}} USING (lead_id)
