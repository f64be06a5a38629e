SELECT l.lead_id,
    cc::BIGINT AS chats_reported, count(*) FILTER (kind = 'chat') AS chats_logged,
    oc::BIGINT AS calls_reported, count(*) FILTER (kind = 'outbound_call') AS calls_logged
FROM {{clean_leads}} l
LEFT JOIN {{clean_touches}} t
    ON t.lead_id = l.lead_id AND occurred_at <= TIMESTAMP '2024-03-22 15:00'
GROUP BY l.lead_id, cc, oc
HAVING cc <> chats_logged OR oc <> calls_logged
