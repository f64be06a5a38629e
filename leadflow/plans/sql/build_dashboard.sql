WITH paid AS (
    SELECT document_id, arg_min(pct, position) AS share
    FROM {{source_share}}
    WHERE fuente = 'meta_ad'
    GROUP BY ALL
), abandonment AS (
    SELECT document_id, pct FROM {{funnel_shares}} WHERE stage = 'abandono'
)
SELECT document_id, site_id,
    coalesce(share, 0) AS paid_share,
    coalesce((doc ->> '$.funnel.activos')::BIGINT, 0) AS activos,
    coalesce(list_sum((doc ->> '$.sankey[*].call')::BIGINT[]), 0)::BIGINT AS called,
    coalesce(list_sum(
        ((doc ->> '$.sankey[*].call_cer') || (doc ->> '$.sankey[*].chat_cer'))::BIGINT[]
    ), 0)::BIGINT AS assigned,
    pct AS abandon_pct,
    coalesce((doc ->> '$.hot.p50')::BIGINT, 0) AS p50,
    coalesce((doc ->> '$.hot.p70')::BIGINT, 0) AS p70,
    coalesce((doc ->> '$.meta.cpl')::DOUBLE, 0) AS cpl,
    coalesce((doc ->> '$.funnel.ganados')::BIGINT, 0) AS ganados,
    new_count, shown, total_handoffs
FROM {{typed_documents}}
JOIN {{detail_coverage}} USING (document_id)
JOIN abandonment USING (document_id)
LEFT JOIN paid USING (document_id)
