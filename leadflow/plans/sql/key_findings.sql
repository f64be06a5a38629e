WITH paid AS (SELECT count(*) AS paid_leads FROM {{clean_leads}} WHERE source = 'meta_ad')
SELECT
    if(leads = 0, 0, floor(paid_leads / leads * 100 + 0.5))::BIGINT AS paid_share,
    activos, called, assigned,
    if(leads = 0, 0, floor(abandono / leads * 100 + 0.5))::BIGINT AS abandon_pct,
    p50, p70,
    coalesce((SELECT cpl FROM {{cost_per_lead}} WHERE source = 'meta_ad'), 0) AS cpl,
    ganados
FROM {{funnel_totals}} POSITIONAL JOIN {{flow_totals}} POSITIONAL JOIN paid
