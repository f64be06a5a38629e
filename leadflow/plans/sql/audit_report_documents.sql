WITH flows AS (
    SELECT document_id,
        bool_or(coalesce((value ->> 'ai')::BIGINT, 0) + coalesce((value ->> 'sin_ai')::BIGINT, 0)
            <> coalesce((value ->> 'total')::BIGINT, 0)) AS ai_split,
        bool_or(coalesce((value ->> 'call')::BIGINT, 0) + coalesce((value ->> 'chat')::BIGINT, 0)
            <> coalesce((value ->> 'ai_activo')::BIGINT, 0)
                + coalesce((value ->> 'sinai_activo')::BIGINT, 0)) AS channels
    FROM (SELECT * FROM {{typed_documents}} WHERE usable), json_each(doc -> 'sankey')
    GROUP BY ALL
), verdicts AS (
    SELECT document_id, site_id, ai_split, channels,
        coalesce(list_sum((doc ->> '$.fuentes[*].total')::BIGINT[]), 0)
            <> coalesce((doc ->> '$.funnel.leads')::BIGINT, 0) AS source_totals,
        coalesce((doc ->> '$.funnel.activos')::BIGINT, 0)
            + coalesce((doc ->> '$.funnel.abandono')::BIGINT, 0)
            + coalesce((doc ->> '$.funnel.duplicado')::BIGINT, 0)
            > coalesce((doc ->> '$.funnel.leads')::BIGINT, 0) AS classes,
        coalesce((doc ->> '$.hot.p70')::BIGINT, 0)
            > coalesce((doc ->> '$.hot.p50')::BIGINT, 0) AS hot,
        json_type(doc, '$.detalle_ventas') = 'ARRAY' AND json_array_length(doc, '$.detalle_ventas')
            <> least(80, coalesce((doc ->> '$.funnel.ventas')::BIGINT, 0)) AS handoff_list,
        (doc ->> '$.meta.leads')::BIGINT > 0 AND abs(
            coalesce((doc ->> '$.meta.cpl')::DECIMAL(19, 8), 0) * (doc ->> '$.meta.leads')::BIGINT
            - coalesce((doc ->> '$.meta.spend')::DECIMAL(19, 8), 0)
        ) > 0.01 * (doc ->> '$.meta.leads')::BIGINT AS cpl
    FROM {{typed_documents}} LEFT JOIN flows USING (document_id)
    WHERE usable
)
SELECT document_id, site_id, problem
FROM verdicts
UNPIVOT (found FOR problem IN (ai_split, channels, source_totals, classes, hot, handoff_list, cpl))
WHERE found
UNION ALL
SELECT document_id, site_id, 'unusable' FROM {{typed_documents}} WHERE NOT usable
