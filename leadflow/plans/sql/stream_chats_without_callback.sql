SELECT touch_id, lead_id, occurred_at, occurred_at + INTERVAL 24 HOUR AS due_at
FROM {{clean_touches}} chat
WHERE kind = 'chat'
    AND due_at <= (SELECT max(occurred_at) FROM lead_touches)
    AND NOT EXISTS (
        SELECT 1 FROM lead_touches t
        WHERE t.lead_id = chat.lead_id AND t.kind = 'outbound_call'
            AND t.occurred_at BETWEEN chat.occurred_at AND chat.occurred_at + INTERVAL 24 HOUR
    )
