WITH figures AS (
    SELECT document_id,
        try_strptime(doc ->> '$.today_lbl', '%d/%m/%Y')::DATE AS report_date,
        coalesce((doc ->> '$.hoy.leads')::BIGINT, 0) AS leads_today,
        coalesce((doc ->> '$.mtd.leads')::BIGINT, 0) AS leads_mtd,
        coalesce((doc ->> '$.funnel.leads')::BIGINT, 0) AS leads_total,
        coalesce((doc ->> '$.hot.p50')::BIGINT, 0) AS p50,
        coalesce((doc ->> '$.hot.p70')::BIGINT, 0) AS p70,
        coalesce(json_array_length(doc, '$.fuentes'), 0)::INT AS n_sources,
        coalesce(json_array_length(doc, '$.daily'), 0)::INT AS n_days,
        coalesce(json_array_length(doc, '$.sankey'), 0)::INT AS n_flows,
        coalesce(json_array_length(doc, '$.detalle_nuevos'), 0)::INT AS n_new,
        coalesce(json_array_length(doc, '$.detalle_ventas'), 0)::INT AS n_handoffs,
        if(has_meta, coalesce((doc ->> '$.meta.spend')::DOUBLE, 0), NULL) AS spend,
        if(has_meta, coalesce((doc ->> '$.meta.auto')::BOOLEAN, false), NULL) AS auto
    FROM (SELECT *, json_type(doc, '$.meta') = 'OBJECT' AS has_meta FROM {{typed_documents}})
    WHERE usable
)
SELECT document_id, site_id, usable, figures.* EXCLUDE (document_id)
FROM {{typed_documents}} LEFT JOIN figures USING (document_id)
