WITH totals AS (
    SELECT is_merged, d, fuente,
        count(*) AS leads,
        count(*) FILTER (disposition IS NULL) AS activos,
        count(*) FILTER (was_handed_off) AS ventas,
        count(*) FILTER (abandoned) AS abandono,
        sum(oc)::BIGINT AS llamadas,
        sum(cc)::BIGINT AS chats
    FROM (
        SELECT true AS is_merged, * FROM {{merged_rows}} WHERE reason = 'kept'
        UNION ALL BY NAME
        SELECT false AS is_merged, * FROM {{clean_leads}}
    )
    GROUP BY ALL
)
SELECT d, fuente, leads, activos, ventas, abandono, llamadas, chats, count(*) = 1 AS changed
FROM totals
GROUP BY ALL
HAVING bool_or(is_merged)
