SELECT date_trunc('hour', occurred_at) AS hour_start, fuente,
    count(*) AS touches,
    count(*) FILTER (kind = 'chat') AS chats,
    count(*) FILTER (kind = 'outbound_call') AS calls,
    count(*) FILTER (kind = 'outbound_call' AND outcome = 'answered') AS answered
FROM {{clean_touches}}
GROUP BY ALL
