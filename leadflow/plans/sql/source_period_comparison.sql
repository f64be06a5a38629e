WITH amounts AS (
    SELECT fuente, hoy, ayer, mtd, pm_full, pm_mtd,
        unnest(['leads', 'ventas', 'llamadas', 'chats']) AS metric,
        unnest([1, if(was_handed_off, 1, 0), oc, cc]) AS amount
    FROM {{clean_leads}} JOIN {{period_flags}} USING (lead_id)
), scoped AS (
    SELECT fuente, metric, amount,
        unnest(['day', 'month', 'like_for_like']) AS scope,
        unnest([hoy, mtd, mtd]) AS in_current,
        unnest([ayer, pm_full, pm_mtd]) AS in_earlier
    FROM amounts
)
SELECT fuente, scope, metric,
    sum(if(in_current, amount, 0))::BIGINT AS cur,
    sum(if(in_earlier, amount, 0))::BIGINT AS prev,
    floor((cur - prev) / nullif(prev, 0) * 100 + 0.5)::BIGINT AS pct
FROM scoped
GROUP BY fuente, scope, metric
