-- The six measures of each period, for every past report date and for today.
WITH dates AS (
    SELECT timezone('America/Cancun', timezone('UTC', run_at))::DATE AS as_of FROM report_runs
    UNION
    SELECT DATE '2024-03-22'
), periods AS (
    SELECT as_of, unnest([
        {period: 'hoy', since: as_of, until: as_of},
        {period: 'ayer', since: as_of - 1, until: as_of - 1},
        {period: 'mtd', since: date_trunc('month', as_of)::DATE, until: as_of},
        {period: 'pm_full', since: date_trunc('month', earlier)::DATE, until: last_day(earlier)},
        {period: 'pm_mtd', since: date_trunc('month', earlier)::DATE, until: earlier}
    ], recursive := true)
    FROM (SELECT as_of, (as_of - INTERVAL 1 MONTH)::DATE AS earlier FROM dates)
)
SELECT as_of, period,
    count(lead_id) AS leads,
    count(lead_id) FILTER (disposition IS NULL) AS activos,
    count(lead_id) FILTER (was_handed_off) AS ventas,
    coalesce(sum(oc), 0)::BIGINT AS llamadas,
    coalesce(sum(cc), 0)::BIGINT AS chats,
    count(lead_id) FILTER (abandoned) AS abandono
FROM periods LEFT JOIN {{clean_leads}} ON d BETWEEN since AND until
GROUP BY ALL
