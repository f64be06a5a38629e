WITH paths AS (
    SELECT fuente, concat_ws('>', if(ai, 'bot', 'staff'), bucket, channel, closer) AS path
    FROM {{classify_flow}}
    WHERE lead_id IN (SELECT lead_id FROM {{trailing_days}} WHERE days = 7)
)
SELECT (row_number() OVER (ORDER BY count(*) DESC, fuente))::INT AS position, fuente,
    count(*) AS total,
    count(*) FILTER (path LIKE 'bot>%') AS ai,
    count(*) FILTER (path LIKE 'staff>%') AS sin_ai,
    count(*) FILTER (path LIKE 'bot>activo%') AS ai_activo,
    count(*) FILTER (path = 'bot>aband') AS ai_aband,
    count(*) FILTER (path = 'bot>dup') AS ai_dup,
    count(*) FILTER (path LIKE 'staff>activo%') AS sinai_activo,
    count(*) FILTER (path = 'staff>aband') AS sinai_aband,
    count(*) FILTER (path = 'staff>dup') AS sinai_dup,
    count(*) FILTER (path LIKE '%>call%') AS "call",
    count(*) FILTER (path LIKE '%>chat%') AS chat,
    count(*) FILTER (path LIKE '%>call>cer') AS call_cer,
    count(*) FILTER (path LIKE '%>call>sincer') AS call_sin,
    count(*) FILTER (path LIKE '%>chat>cer') AS chat_cer,
    count(*) FILTER (path LIKE '%>chat>sincer') AS chat_sin
FROM paths
GROUP BY fuente
