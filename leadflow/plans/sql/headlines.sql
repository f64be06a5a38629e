-- The headline for every past report date and for today.
WITH side_by_side AS (
    SELECT as_of,
        any_value(t) FILTER (period = 'hoy') AS hoy,
        any_value(t) FILTER (period = 'ayer') AS ayer,
        any_value(t) FILTER (period = 'mtd') AS mtd,
        any_value(t) FILTER (period = 'pm_full') AS pm,
        any_value(t) FILTER (period = 'pm_mtd') AS pm_mtd
    FROM {{period_totals}} t
    GROUP BY as_of
)
SELECT as_of,
    hoy.leads AS l_hoy, hoy.activos AS act_hoy, hoy.ventas AS v_hoy,
    hoy.llamadas AS call_hoy, hoy.chats AS chat_hoy, hoy.abandono AS ab_hoy,
    ayer.leads AS l_ayer, ayer.activos AS act_ayer, ayer.ventas AS v_ayer,
    ayer.llamadas AS call_ayer, ayer.chats AS chat_ayer, ayer.abandono AS ab_ayer,
    mtd.leads AS l_mtd, mtd.ventas AS v_mtd, mtd.llamadas AS call_mtd, mtd.chats AS chat_mtd,
    pm.leads AS l_pm, pm.ventas AS v_pm, pm.llamadas AS call_pm, pm.chats AS chat_pm,
    pm_mtd.leads AS l_pm_mtd,
    strftime(as_of, '%d/%m/%Y') AS today_lbl,
    strftime(as_of, '%m/%Y') AS mes_act,
    strftime(as_of - INTERVAL 1 MONTH, '%m/%Y') AS mes_ant
FROM side_by_side
