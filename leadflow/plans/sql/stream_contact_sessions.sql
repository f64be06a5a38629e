WITH pauses AS (
    SELECT *,
        occurred_at - lag(occurred_at) OVER (PARTITION BY lead_id ORDER BY occurred_at) AS pause
    FROM (SELECT DISTINCT * FROM lead_touches)
    WHERE lead_id IS NOT NULL AND occurred_at IS NOT NULL
), numbered AS (
    SELECT *,
        count(*) FILTER (pause > INTERVAL 30 MINUTE)
            OVER (PARTITION BY lead_id ORDER BY occurred_at) AS session
    FROM pauses
)
SELECT lead_id, min(occurred_at) AS started_at, max(occurred_at) AS ended_at,
    count(*) AS touches,
    count(*) FILTER (kind = 'chat') AS chats,
    count(*) FILTER (kind = 'outbound_call') AS calls
FROM numbered
GROUP BY lead_id, session
