SELECT lead_id, fuente, ai, bucket, channel, closer
FROM {{classify_leads}} JOIN {{clean_leads}} USING (lead_id)
