SELECT document_id, site_id,
    doc ->> '$.generado_en' AS generado_en, doc ->> '$.today_lbl' AS today_lbl,
    doc ->> '$.mes_act' AS mes_act, doc ->> '$.mes_ant' AS mes_ant,
    coalesce(doc ->> '$.sankey_periodo', '') AS sankey_periodo,
    coalesce((doc ->> '$.pm_full.leads')::BIGINT, 0) AS pm_leads,
    coalesce((doc ->> '$.pm_mtd_leads')::BIGINT, 0) AS pm_mtd_leads,
    coalesce((doc ->> '$.funnel.leads')::BIGINT, 0) AS leads_total,
    coalesce(json_type(doc, '$.meta') = 'OBJECT', false) AS has_spend,
    if(has_spend, coalesce((doc ->> '$.meta.spend')::DOUBLE, 0), NULL) AS spend,
    doc ->> '$.meta.updated' AS updated,
    if(has_spend, coalesce((doc ->> '$.meta.leads')::BIGINT, 0), NULL) AS paid_leads,
    if(has_spend, coalesce((doc ->> '$.meta.cpl')::DOUBLE, 0), NULL) AS cpl,
    if(has_spend, coalesce((doc ->> '$.meta.auto')::BOOLEAN, false), NULL) AS auto
FROM {{typed_documents}}
WHERE usable
