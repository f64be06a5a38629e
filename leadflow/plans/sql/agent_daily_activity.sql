SELECT activity_day, coalesce(agent, '(sin asignar)') AS agent,
    count(*) AS touches,
    count(DISTINCT lead_id) AS leads,
    count(*) FILTER (kind = 'chat') AS chats,
    count(*) FILTER (kind = 'outbound_call') AS calls,
    count(*) FILTER (kind = 'outbound_call' AND outcome = 'answered') AS answered,
    coalesce(sum(duration_s) FILTER (kind = 'outbound_call' AND outcome = 'answered'), 0)::BIGINT
        AS talk_seconds
FROM {{clean_touches}}
GROUP BY 1, 2
