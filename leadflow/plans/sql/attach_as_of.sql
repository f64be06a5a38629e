WITH covered AS (
    SELECT as_of, today_lbl, mes_act, mes_ant,
        strftime(as_of - 6, '%d/%m – ') || strftime(as_of, '%d/%m (últimos 7 días)')
            AS sankey_periodo,
        unnest(generate_series(strptime(mes_ant, '%m/%Y'), as_of, INTERVAL 1 DAY))::DATE AS d
    FROM {{backfill_headline_kpis}}
), daily AS (
    SELECT d,
        count(*) AS leads,
        count(*) FILTER (disposition IS NULL) AS activos,
        count(*) FILTER (was_handed_off) AS ventas,
        sum(oc)::BIGINT AS llamadas,
        sum(cc)::BIGINT AS chats,
        count(*) FILTER (abandoned) AS abandono
    FROM {{clean_leads}}
    GROUP BY d
)
SELECT covered.d, covered.* EXCLUDE (d), daily.* EXCLUDE (d) FROM covered LEFT JOIN daily USING (d)
