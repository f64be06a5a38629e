-- Each timed touch of a clean lead, once.
SELECT t.*, l.fuente, timezone('America/Cancun', timezone('UTC', occurred_at))::DATE AS activity_day
FROM (SELECT DISTINCT * FROM lead_touches) t
JOIN {{clean_leads}} l USING (lead_id)
WHERE occurred_at IS NOT NULL
