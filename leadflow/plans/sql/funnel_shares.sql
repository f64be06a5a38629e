WITH stages(position, stage) AS (
    VALUES (1, 'leads'), (2, 'activos'), (3, 'ventas'), (4, 'ganados'), (5, 'abandono'),
        (6, 'duplicado')
)
SELECT document_id, position, stage,
    coalesce((doc -> 'funnel' ->> stage)::BIGINT, 0) AS value,
    if(leads > 0, floor(value / leads * 100 + 0.5), 0)::BIGINT AS pct
FROM (SELECT *, (doc ->> '$.funnel.leads')::BIGINT AS leads FROM {{typed_documents}})
JOIN stages ON usable
