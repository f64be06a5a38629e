WITH dated AS (
    FROM {{read_snapshot}} JOIN {{typed_documents}} USING (document_id, site_id, usable)
    WHERE report_date IS NOT NULL
), contributions AS (
    FROM (SELECT DISTINCT report_date AS d FROM dated) JOIN dated ON report_date <= d
    QUALIFY row_number() OVER (
        PARTITION BY d, site_id ORDER BY report_date DESC, published_at DESC, document_id DESC
    ) = 1
), sums AS (
    SELECT d, count(*) AS sites, count(*) FILTER (report_date < d) AS stale_sites,
        count(spend) AS spend_sites,
        sum(if(report_date = d, leads_today, 0))::BIGINT AS leads_today,
        sum(leads_total)::BIGINT AS leads,
        coalesce(sum((doc ->> '$.funnel.activos')::BIGINT), 0)::BIGINT AS activos,
        coalesce(sum((doc ->> '$.funnel.abandono')::BIGINT), 0)::BIGINT AS abandono,
        coalesce(sum((doc ->> '$.funnel.duplicado')::BIGINT), 0)::BIGINT AS duplicado,
        coalesce(sum((doc ->> '$.funnel.ventas')::BIGINT), 0)::BIGINT AS ventas,
        coalesce(sum((doc ->> '$.funnel.ganados')::BIGINT), 0)::BIGINT AS ganados,
        coalesce(sum((doc ->> '$.meta.spend')::DECIMAL(24, 2)), 0)::DOUBLE AS spend,
        coalesce(sum((doc ->> '$.meta.leads')::BIGINT), 0)::BIGINT AS paid_leads
    FROM contributions GROUP BY d
)
SELECT *, if(paid_leads > 0, round(round(spend * 100) / paid_leads) / 100, 0) AS cpl FROM sums
