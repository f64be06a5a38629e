WITH cards(scope, current, earlier, metric) AS (
    SELECT 'day', 'hoy', 'ayer',
        unnest(['leads', 'activos', 'ventas', 'abandono', 'llamadas', 'chats'])
    UNION ALL
    SELECT 'month', 'mtd', 'pm_full', unnest(['leads', 'ventas', 'llamadas', 'chats'])
)
SELECT document_id, scope, metric,
    coalesce((doc -> current ->> metric)::BIGINT, 0) AS cur,
    coalesce((doc -> earlier ->> metric)::BIGINT, 0) AS prev,
    floor((cur - prev) / nullif(prev, 0) * 100 + 0.5)::BIGINT AS pct,
    CASE
        WHEN prev = 0 THEN if(cur > 0, 'new', 'flat')
        ELSE ['down', 'flat', 'up'][sign(pct) + 2]
    END AS direction,
    CASE
        WHEN direction = 'flat' THEN 'neutral'
        WHEN direction = 'new' OR (direction = 'up') <> (metric = 'abandono') THEN 'good'
        ELSE 'bad'
    END AS sentiment
FROM {{typed_documents}} JOIN cards ON usable
