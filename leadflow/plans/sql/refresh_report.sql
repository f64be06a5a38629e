WITH headline AS (
    SELECT json_object(
        'generado_en', '22/03/2024 10:00 (Cancún)',
        'sankey_periodo', '16/03 – 22/03 (últimos 7 días)',
        'today_lbl', today_lbl, 'mes_act', mes_act, 'mes_ant', mes_ant, 'pm_mtd_leads', l_pm_mtd
    ) AS scalars
    FROM {{headline_kpis}}
), objects(section, position, body) AS (
    SELECT period, 0, to_json(t) FROM {{day_over_day}} t
    UNION ALL SELECT period, 0, to_json(t) FROM {{month_over_month}} t
    UNION ALL SELECT 'funnel', 0, to_json(t)
        FROM (SELECT * EXCLUDE (p50, p70) FROM {{funnel_totals}}) t
    UNION ALL SELECT 'hot', 0, to_json(t) FROM {{hot_leads}} t
    UNION ALL SELECT 'meta', 0, to_json(t) FROM {{cost_per_lead}} t WHERE source = 'meta_ad'
    UNION ALL SELECT 'fuentes', position, to_json(t) FROM {{source_breakdown}} t
    UNION ALL SELECT 'daily', row_number() OVER (ORDER BY d), to_json(t) FROM {{daily_trend}} t
    UNION ALL SELECT 'sankey', position, to_json(t) FROM {{source_flow_matrix}} t
    UNION ALL SELECT 'detalle_nuevos', position, to_json(t) FROM {{new_leads_today}} t
    UNION ALL SELECT 'detalle_ventas', position, to_json(t) FROM {{recent_handoffs}} t
), scalars(section, position, field, value) AS (
    SELECT key, 0, '', value FROM headline, json_each(scalars)
    UNION ALL
    SELECT section, position, key, value FROM objects, json_each(body)
    WHERE key NOT IN ('period', 'position', 'd', 'source')
)
SELECT section, position::INT AS position, field,
    if(json_type(value) IN ('VARCHAR', 'BOOLEAN'), value ->> '$', NULL) AS text_value,
    if(text_value IS NULL, value ->> '$', NULL)::DOUBLE AS number_value
FROM scalars
