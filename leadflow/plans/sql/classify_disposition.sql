SELECT lead_id, disposition, status FROM {{classify_leads}} JOIN lead_report USING (lead_id)
