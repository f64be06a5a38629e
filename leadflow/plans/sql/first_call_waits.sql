-- Each clean lead with a first contact, and its wait for a first call up to the report time.
SELECT *, (
    SELECT min(occurred_at) FROM lead_touches t
    WHERE t.lead_id = l.lead_id AND kind = 'outbound_call'
        AND occurred_at BETWEEN first_contact_at AND TIMESTAMP '2024-03-22 15:00'
) - first_contact_at AS wait
FROM {{clean_leads}} l
WHERE first_contact_at IS NOT NULL
